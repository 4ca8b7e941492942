"""The enrich step: score, label and fine-tag headlines, and stamp the run time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.functions.sectors import fine_sector
from venturelens.functions.times import utc_seconds
from venturelens.operators.scoring import attach_scores

SCORED_COLUMNS = ("title", "sentiment_score", "sentiment_label", "sector", "ingested_at")
DEFAULT_RUN_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)


def run_stamp(run_time: datetime | None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the run in UTC; the current time when not given."""
    if run_time is None:
        return utc_seconds(F.current_timestamp())
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return F.lit(run_time.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))


def enrich(rows: DataFrame, lexicon: DataFrame, run_time: datetime | None = DEFAULT_RUN_TIME) -> DataFrame:
    """Add score, label, fine sector (replacing any sector) and the run stamp to every row.

    ``rows`` holds distinct rows (for example one per run and position).  One output
    row per input row; a NULL title scores 0.0, neutral, sector 'other'.
    """
    base = rows.drop("sector", "ingested_at", "sentiment_score", "sentiment_label")
    scored = attach_scores(base, lexicon)
    return scored.withColumn("sector", fine_sector(F.col("title"))) \
        .withColumn("ingested_at", run_stamp(run_time))
