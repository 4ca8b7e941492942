"""Writing tables.

Writes replace what they own: a whole table (``overwrite``) or, for tables
partitioned by run or file, only the partitions present in the new data (dynamic
partition overwrite), so a retried or re-landed run replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from venturelens.session import cut_lineage


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_parquet_counted(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` with ``df`` and return the rows written.

    The count is an observed metric collected while the write runs, so the data is
    not read a second time to count it.
    """
    observation = Observation("written")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(observation.get["rows"])


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet",
                       one_file_per_partition: bool = True, whole: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    With ``whole`` the table is replaced, so partitions without rows go as well.

    With ``one_file_per_partition`` rows are first hash-partitioned on the partition
    columns, so each run or file lands as a single file and a retry rewrites exactly it.
    """
    cols = list(partition_cols)
    data = df.repartition(*cols) if one_file_per_partition else df
    (data.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(*cols).format(fmt).save(path))


def merge_by_key(updates: DataFrame, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Merge ``updates`` into the Parquet table at ``path``, replacing every ``key`` they hold.

    The table is partitioned into ``buckets`` hash buckets of ``key``.  A merge reads
    only the buckets the updates touch, keeps their rows whose key is not being
    replaced, adds the updates and rewrites just those buckets (dynamic partition
    overwrite).  The merged buckets are checkpointed before the write, because they
    are read from the same place they are written to.  Merging the same updates
    again gives the same table.  The updates are stored first, because a merge reads
    them several times.  Returns the table read back.
    """
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int").alias("_bucket")
    fresh = cut_lineage(updates.withColumn("_bucket", bucket))
    if path_exists(spark, path):
        current = spark.read.schema(fresh.schema).parquet(path)
        touched = fresh.select("_bucket").distinct()
        kept = current.join(F.broadcast(touched), "_bucket", "left_semi") \
            .join(fresh.select(key).distinct(), key, "left_anti")
        merged = cut_lineage(kept.unionByName(fresh.select(*kept.columns)))
    else:
        merged = fresh
    replace_partitions(merged, path, ["_bucket"])
    return spark.read.schema(fresh.schema).parquet(path).drop("_bucket")


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether the file system that Spark uses for ``path`` has it (as a folder, if asked)."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and (not folder or files.getFileStatus(target).isDirectory())
