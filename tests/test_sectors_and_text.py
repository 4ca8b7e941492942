"""Sector taxonomies, text stripping, URL canonical forms and publication times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from venturelens.functions.sectors import broad_sector, broad_sector_of, fine_sector
from venturelens.functions.text import strip_outer
from venturelens.functions.times import parse_iso_instant, publication_time, utc_date
from venturelens.functions.urls import canonical_url

SECTOR_CASES = [
    ("Fintech firm closes round", "Technology", "other"),
    ("Retail giant opens store", "Technology", "ecommerce"),
    ("Acme raises Series B", "Technology", "other"),
    ("Venture capital slows", "Technology", "other"),
    ("Bitcoin slides", "Fintech", "other"),
    ("Hospital group expands", "Healthcare", "medical"),
    ("Revenue doubles", "CleanTech", "other"),
    ("Happy customers", "Other", "software"),
    ("Mobile app ships", "Other", "software"),
    ("Android phone ships", "Other", "mobile"),
    ("Windows update", "Other", "cleantech"),
    ("Cloud costs drop", "Technology", "enterprise"),
    ("Online school opens", "Education", "web"),
    ("Food brand grows", "Consumer & Retail", "other"),
    ("Music label signs duo", "Media & Entertainment", "other"),
    ("Biotech wins grant", "Technology", "biotech"),
    ("", "Other", "other"),
    (None, "Other", "other"),
]


def test_sector_taxonomies(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in SECTOR_CASES], "title string")
    got = df.select(broad_sector(F.col("title")).alias("b"), fine_sector(F.col("title")).alias("f")).collect()
    assert [(r.b, r.f) for r in got] == [(b, f) for _, b, f in SECTOR_CASES]


def test_broad_sector_uses_description_and_ignores_case(spark):
    df = spark.createDataFrame([("Steel mill shuts", "Moves to the CLOUD"), ("STEEL MILL", None)],
                               "title string, description string")
    got = [r.s for r in df.select(broad_sector(F.col("title"), F.col("description")).alias("s")).collect()]
    assert got == ["Technology", "Other"]


def test_word_boundary_matching(spark):
    df = spark.createDataFrame([("Acme raises Series B",), ("New AI lab opens",), ("Deep-learning chips",),
                                ("Revenue doubles",), ("EV maker grows",)], "title string")
    got = [r.s for r in df.select(broad_sector(F.col("title"), None, match="word").alias("s")).collect()]
    # 'raises' no longer counts as 'ai'; 'revenue' no longer holds 'ev'; a hyphen is a
    # boundary, so 'learning' matches in 'Deep-learning' while 'deep learning' does not.
    assert got == ["Other", "Technology", "Education", "Other", "CleanTech"]


def test_market_sector(spark):
    df = spark.createDataFrame([("Semiconductors",), ("Hospitality",), ("none",)], "m string")
    assert [r.s for r in df.select(broad_sector_of(F.col("m")).alias("s")).collect()] == \
        ["Technology", "Healthcare", "Other"]


def test_strip_outer_matches_python(spark):
    samples = [" a ", "\t\n b \r", " c ", "\x1cd\x1f", "e​", "  ", "", None, "in ner"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.t for r in df.select(strip_outer(F.col("s")).alias("t")).collect()]
    assert got == [None if s is None else s.strip() for s in samples]


@pytest.mark.parametrize("url, expected", [
    (" HTTPS://News.Example.COM/Path/Story/?utm_source=x#frag ", "https://news.example.com/Path/Story"),
    ("https://a.example/x", "https://a.example/x"),
    ("https://a.example/x/", "https://a.example/x"),
    ("https://A.example", "https://a.example"),
    ("", None),
    ("   ", None),
    (None, None),
])
def test_canonical_url(spark, url, expected):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(canonical_url(F.col("u")).alias("c")).collect()[0].c == expected


@pytest.mark.parametrize("text, status, expected", [
    ("2024-01-02T10:00:00Z", "ok", dt.datetime(2024, 1, 2, 10, 0, 0)),
    ("2024-01-02T10:00:00.123456789+05:30", "ok", dt.datetime(2024, 1, 2, 4, 30, 0, 123456)),
    (" 2024-01-02T10:00:00.5-02:00 ", "ok", dt.datetime(2024, 1, 2, 12, 0, 0, 500000)),
    ("Tue, 02 Jan 2024 10:00:00 GMT", "ok", dt.datetime(2024, 1, 2, 10, 0, 0)),
    ("Mon, 02 Jan 2024 10:00:00 GMT", "ok", dt.datetime(2024, 1, 2, 10, 0, 0)),
    ("2024-02-30T10:00:00Z", "invalid", None),
    ("2024-01-02T24:00:00Z", "invalid", None),
    ("2024-01-02 10:00:00", "invalid", None),
    ("2024-01-02T10:00:00", "invalid", None),
    ("yesterday", "invalid", None),
    ("", "missing", None),
    ("  ", "missing", None),
    (None, "missing", None),
])
def test_publication_time(spark, text, status, expected):
    df = spark.createDataFrame([(text,)], "p string")
    row = df.select(publication_time(F.col("p")).alias("t")).collect()[0].t
    assert row.status == status
    assert row.published_ts == expected


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-01-02T02:00:00Z",)], "s string")
        got = df.select(utc_date(parse_iso_instant(F.col("s"))).alias("d")).collect()[0].d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2024, 1, 2)
