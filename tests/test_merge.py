"""Merging scored runs: a run merged again replaces its rows; re-merging changes nothing."""

from __future__ import annotations

import os

from venturelens.plans.jobs import merge_scored_runs

SCHEMA = "batch_id bigint, pos int, title string"


def _table(spark, path):
    return sorted((r.batch_id, r.pos, r.title, r.sentiment_label, r.sector)
                  for r in spark.read.parquet(path).drop("_bucket").collect())


def test_merge_replaces_runs(spark, scratch_dir):
    lexicon = spark.createDataFrame([("great", 3.0)], "token string, valence double")
    path = os.path.join(scratch_dir, "scored")
    first = spark.createDataFrame([(1, 0, "great app"), (1, 1, "web shop"), (2, 0, "plain"), (2, 0, "plain")], SCHEMA)
    merge_scored_runs(spark, first, lexicon, path, buckets=4)
    assert _table(spark, path) == [(1, 0, "great app", "positive", "software"),
                                   (1, 1, "web shop", "neutral", "web"),
                                   (2, 0, "plain", "neutral", "other")]
    again = spark.createDataFrame([(1, 0, "new title"), (3, 5, None)], SCHEMA)
    merge_scored_runs(spark, again, lexicon, path, buckets=4)
    expected = [(1, 0, "new title", "neutral", "other"), (2, 0, "plain", "neutral", "other"),
                (3, 5, None, "neutral", "other")]
    assert _table(spark, path) == expected
    merge_scored_runs(spark, again, lexicon, path, buckets=4)
    assert _table(spark, path) == expected


def test_news_cycle_reports_rows_scored(spark, data_root):
    from venturelens.plans.jobs import news_cycle
    from venturelens.session import run_folder

    d = f"{data_root}/sf0.001"
    scored = news_cycle(spark, d)
    folder = run_folder(spark, "news_cycle", d)
    report = spark.read.parquet(f"{folder}/report").collect()[0]
    assert report.rows_scored == scored.count() == spark.read.parquet(f"{folder}/news_sentiment").count()
    assert spark.read.parquet(f"{folder}/news_sentiment").columns == [
        "title", "sentiment_score", "sentiment_label", "sector", "ingested_at"]
