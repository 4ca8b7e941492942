"""Tables that a job builds up over several calls, and that readers only see complete.

Every call of such a job writes its tables beside those of earlier calls and is recorded
last, by one small file that appears as a whole.  Until then readers, and the next call, see
what the last recorded call left.  A call that breaks off therefore leaves no trace in any
result, and repeating it writes over its remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Versions kept of a table that every call replaces, so that readers can finish what they began.
VERSIONS = 3


class Calls:
    """The recorded calls of one job under ``root``, and the next one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        folder = self._path(f"{self.root}/_calls")
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        self.last = max((int(n) for n in names if n.isdigit()), default=0)

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def add(self, rows: DataFrame, table: str) -> DataFrame:
        """Write what this call adds to a table, and return it read back."""
        path = f"{self.root}/{table}/call={self.last + 1}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def added(self, table: str, schema: str) -> DataFrame:
        """Everything that recorded calls added to a table, with the number of the ``call``."""
        if not self.last:
            return self.spark.createDataFrame([], f"{schema}, call INT")
        rows = self.spark.read.schema(f"{schema}, call INT").parquet(f"{self.root}/{table}")
        return rows.filter(F.col("call") <= self.last)

    def replace(self, rows: DataFrame, table: str) -> DataFrame:
        """Write this call's version of a table, and return it read back."""
        path = f"{self.root}/{table}/version={(self.last + 1) % VERSIONS}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def current(self, table: str, schema: str) -> DataFrame:
        """A table as the last recorded call left it."""
        if not self.last:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/version={self.last % VERSIONS}")

    def record(self) -> None:
        """Make the tables of this call count.  Fails when another call was recorded meanwhile."""
        marker = self._path(f"{self.root}/_calls/{self.last + 1}")
        marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(marker, False).close()
        self.last += 1
