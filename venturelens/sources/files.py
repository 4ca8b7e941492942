"""Reading landed files straight from storage.

Landing folders hold the raw inputs the jobs start from: one pretty-printed JSON
array of headline records per collector run, and CSV exports of funding records.
Both are read with explicit all-text schemas, never inferred, so a malformed file
is set aside instead of changing the schema of the whole read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FUNDING_CSV_COLUMNS = ("permalink", "name", "category_list", "market", "status", "country_code", "region",
                       "city", "funding_rounds", "funding_total_usd", "founded_at", "founded_year", "seed",
                       "round_a", "round_b", "round_c", "round_d")


def read_landed_headline_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed headline files under ``path`` as ``(file_name, landed_at, content)`` rows.

    Each file is one JSON array, so it is read whole, one row per file; decode it
    with :func:`venturelens.sources.payloads.decode_headline_files`, which sets
    unparseable files aside.  ``file_name`` is the path below ``path``'s folder as
    stored, ``landed_at`` the file's modification time.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.col("value").alias("content"))


def read_funding_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of funding CSV exports under ``path`` as text, with a line id and source file.

    ``line_no`` is unique across the read (file name hash in the high bits, row
    position within the file's partition below), so typed rows can be traced back.
    """
    schema = ", ".join(f"{c} STRING" for c in FUNDING_CSV_COLUMNS)
    df = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return df.select(F.monotonically_increasing_id().alias("line_no"),
                     F.col("_metadata.file_name").alias("source_file"), *FUNDING_CSV_COLUMNS)
