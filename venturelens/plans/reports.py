"""Scored-table reports and the market view joining news to funding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from venturelens.operators import funding as fund
from venturelens.operators import reports as rep
from venturelens.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_sentiment")


def _rollup(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None) -> DataFrame:
    return fund.sector_rollup(fund.funding_by_sector_country(read_table(spark, data_dir, "startup_funding")), sectors)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline count and mean score per sentiment label."""
    return rep.sentiment_distribution(_scored(spark, data_dir))


def headline_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the scored table."""
    return rep.headline_total(_scored(spark, data_dir))


def sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor Sentiment Index with its label."""
    return rep.sentiment_index(_scored(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's share of all headlines."""
    return rep.sentiment_share(rep.sentiment_distribution(_scored(spark, data_dir)))


def sentiment_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, neutral and negative figures in fixed slots."""
    return rep.sentiment_cards(rep.sentiment_distribution(_scored(spark, data_dir)))


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels checked against stored scores."""
    return rep.label_consistency(_scored(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quartiles per fine sector."""
    return rep.approx_score_quantiles(_scored(spark, data_dir))


def sector_sentiment(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """Funding roll-up of each chosen sector with its news sentiment."""
    return rep.sector_sentiment(_rollup(spark, data_dir, sectors), _scored(spark, data_dir))


def market_divergence(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """Sectors ranked on sentiment and funding, with emerging ones flagged."""
    return rep.market_divergence(rep.sector_sentiment(_rollup(spark, data_dir, sectors), _scored(spark, data_dir)))


def market_snapshot(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """The whole report in one row."""
    return rep.market_snapshot(read_table(spark, data_dir, "startup_funding"), _scored(spark, data_dir), sectors)
