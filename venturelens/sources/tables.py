"""Reading the project's Parquet tables.

Every table lives as ``<data_dir>/<name>.parquet``.  Reads go through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into the
scan; nothing is read eagerly here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the news and funding domain.
TABLES = ("news_payloads", "headline_files", "raw_headlines", "headline_ratings",
          "news_sentiment", "startup_funding", "funding_raw", "lexicon")


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table."""
    return spark.read.parquet(table_path(data_dir, name))
