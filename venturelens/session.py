"""Session settings, output locations and lineage cuts.

Jobs that write tables place them under one output root so that a cluster can point
every run at shared storage.  The root is the Spark setting
``spark.venturelens.outputDir`` when present, else a ``venturelens`` folder inside the
SQL warehouse directory.  Lineage is cut with reliable checkpoints in the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset does this module
choose a folder under the output root.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.venturelens.outputDir"
# Part of every job folder; raised whenever a job's stored layout changes, so a new
# release never merges into or resumes from tables written by an older one.
LAYOUT_VERSION = 1


def build_session(app_name: str = "venturelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; the session time zone is UTC so that dates shown to
    users are UTC dates (the jobs themselves do not depend on it).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/venturelens"


def run_folder(spark: SparkSession, job: str, data_dir: str, fresh: bool = False) -> str:
    """Output folder of one job over one input folder.

    By default the folder is stable, so re-running the job over the same input
    replaces (or merges into) its tables in place.  ``fresh=True`` gives every call
    a folder of its own, for runs that must start from nothing.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    folder = f"{output_root(spark)}/{job}/v{LAYOUT_VERSION}/{base}-{tag}"
    return f"{folder}/run-{uuid.uuid4().hex[:12]}" if fresh else folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session, choosing one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


# Tables that cut_lineage stored since the innermost stored_tables_removed began.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


@contextmanager
def stored_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`cut_lineage` stores in this block as soon as it ends.

    For steps that a long-lived application repeats; no DataFrame may be read after the block.
    """
    token = _stored.set([])
    try:
        yield
    finally:
        for path in _stored.get():
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            files = target.getFileSystem(spark._jsc.hadoopConfiguration())
            files.delete(target, True)
            files.cancelDeleteOnExit(target)
        _stored.reset(token)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a table in the shared checkpoint folder and read it back.

    Used by iterative jobs so that each round starts from stored data instead of
    replaying every earlier round after an executor loss.  A written table carries its
    true size, while a checkpointed DataFrame keeps the estimate of the plan behind it,
    which joins multiply from round to round until planning itself stalls.  The table
    is removed when the application ends, or with :func:`stored_tables_removed`.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    if _stored.get() is not None:
        _stored.get().append(path)
    return spark.read.schema(df.schema).parquet(path)
