"""Sentiment index, distribution and the market view."""

from __future__ import annotations

import pytest

from venturelens.operators import reports as rep

SCORED_SCHEMA = "title string, sentiment_score float, sentiment_label string, sector string, ingested_at string"


def _scored(spark, pos, neg, neu):
    rows = ([("up", 0.5, "positive", "other", "t")] * pos + [("down", -0.5, "negative", "other", "t")] * neg
            + [("flat", 0.0, "neutral", "other", "t")] * neu)
    return spark.createDataFrame(rows, SCORED_SCHEMA)


@pytest.mark.parametrize("pos, neg, neu, isi, label", [
    (0, 0, 0, 0.0, "Neutral"),
    (1, 0, 19, 5.0, "Neutral"),
    (0, 1, 19, -5.0, "Neutral"),
    (1, 0, 18, 5.26, "Bullish"),
    (0, 3, 1, -75.0, "Bearish"),
    (1, 0, 31, 3.12, "Neutral"),
    (1251, 0, 23749, 5.0, "Neutral"),
])
def test_sentiment_index(spark, pos, neg, neu, isi, label):
    row = rep.sentiment_index(_scored(spark, pos, neg, neu)).collect()[0]
    assert (row.isi, row.isi_label) == (isi, label)


def test_distribution_shares_and_cards(spark):
    scored = _scored(spark, 3, 1, 0)
    dist = rep.sentiment_distribution(scored)
    shares = {r.sentiment_label: r.share_pct for r in rep.sentiment_share(dist).collect()}
    assert shares == {"positive": 75.0, "negative": 25.0}
    cards = rep.sentiment_cards(dist).collect()[0]
    assert (cards.positive_count, cards.neutral_count, cards.negative_count) == (3, None, 1)
    assert sum(r.headline_count for r in dist.collect()) == rep.headline_total(scored).collect()[0].total


def test_snapshot_without_rollup_rows(spark):
    funding = spark.createDataFrame([], "name string, sector string, country_code string, funding_total_usd double, "
                                        "founded_year int, seed double, round_a double, round_b double, "
                                        "round_c double, round_d double")
    row = rep.market_snapshot(funding, _scored(spark, 1, 0, 0)).collect()[0]
    assert (row.total_startups, row.sector_count, row.top_sector, row.summary) == (0, 0, None, None)
    assert (row.isi, row.tone, row.headlines) == (100.0, "slightly positive", 1)


def test_sector_sentiment_trend_totals(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from venturelens.functions.times import parse_iso_instant
    from venturelens.operators import funding as fund
    from venturelens.operators.news_sentiment import batch_sentiment_index, sector_sentiment_trend
    from venturelens.sources.tables import read_table

    d = os.path.join(data_root, "odd")
    raw, lexicon = read_table(spark, d, "raw_headlines"), read_table(spark, d, "lexicon")
    rollup = fund.sector_rollup(fund.funding_by_sector_country(read_table(spark, d, "startup_funding")))
    trend = sector_sentiment_trend(raw, lexicon, rollup).collect()
    readable = raw.dropDuplicates(["batch_id", "pos"]).filter(parse_iso_instant(F.col("ingested_at")).isNotNull())
    assert sum(r.headlines for r in trend) == readable.count()
    by_batch = batch_sentiment_index(raw.filter(parse_iso_instant(F.col("ingested_at")).isNotNull()), lexicon)
    assert sum(r.headlines for r in trend) == sum(r.headlines for r in by_batch.collect())
    funded = {r.sector: r.total_funding for r in rollup.collect()}
    assert all(r.total_funding == funded.get(r.sector) for r in trend)
