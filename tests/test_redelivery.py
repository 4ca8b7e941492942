"""Landed data that comes again, comes empty or comes broken; the inputs are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from venturelens.functions.times import iso_utc_micros
from venturelens.operators.components import component_labels
from venturelens.plans.jobs import merge_scored_runs

RUNS = "batch_id bigint, pos int, title string"


def test_merge_keeps_other_runs_under_a_file_uri(spark, scratch_dir):
    lexicon = spark.createDataFrame([("great", 3.0)], "token string, valence double")
    path = f"file:{scratch_dir}/scored"
    merge_scored_runs(spark, spark.createDataFrame([(i, 0, "t") for i in range(10)], RUNS), lexicon, path, buckets=4)
    merge_scored_runs(spark, spark.createDataFrame([(10, 0, "t")], RUNS), lexicon, path, buckets=4)
    assert spark.read.parquet(path).count() == 11


def test_stamps_are_utc_in_a_daylight_saving_gap(spark):
    at = spark.createDataFrame([(1710037800,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert at.select(iso_utc_micros(F.col("t"))).first()[0] == "2024-03-10T02:30:00.000000+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(150)] + [(900, 901), (7, 7)], "src long, dst long")
    labels = {r.node: r.label for r in component_labels(edges).collect()}
    assert labels == {**{i: 0 for i in range(151)}, 900: 900, 901: 900}
