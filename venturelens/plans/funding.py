"""Funding report jobs: each reads the tables of a data folder and returns a DataFrame.

Reports on chosen sectors take them as ``sectors``; by default that is all but 'Other'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from venturelens.operators import funding as fund
from venturelens.sources.tables import read_table


def _funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_funding")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return fund.funding_by_sector_country(_funding(spark, data_dir))


def funding_by_sector_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid funding records rolled up per sector and country."""
    return _cells(spark, data_dir)


def sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding per founding year and sector, 2000 to 2015, without Other."""
    return fund.sector_trends(_funding(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that reached each funding stage."""
    return fund.stage_counts(_funding(spark, data_dir))


def sector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors a report user can choose."""
    return fund.sector_options(_cells(spark, data_dir))


def sector_rollup(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """Sector-country cells rolled up per chosen sector (default: all but Other)."""
    return fund.sector_rollup(_cells(spark, data_dir), sectors)


def country_rollup(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """Chosen cells rolled up per country with log10 funding."""
    return fund.country_rollup(_cells(spark, data_dir), sectors)


def funding_kpis(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """Total startups, total funding and average deal size of the chosen sectors."""
    return fund.funding_kpis(fund.sector_rollup(_cells(spark, data_dir), sectors))


def top_sector(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """The chosen sector with the most funding."""
    return fund.top_sector(fund.sector_rollup(_cells(spark, data_dir), sectors))


def sector_ranking(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """Chosen sectors from least to most funded."""
    return fund.sector_ranking(fund.sector_rollup(_cells(spark, data_dir), sectors))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five funnel rows, Seed through Series D."""
    return fund.stage_funnel(fund.stage_counts(_funding(spark, data_dir)))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel stages as percentages of Seed."""
    return fund.funnel_conversion(fund.stage_funnel(fund.stage_counts(_funding(spark, data_dir))))


def sector_funding_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth per sector over 2000 to 2015 with gaps as zero."""
    return fund.sector_funding_growth(fund.sector_trends(_funding(spark, data_dir)))


def founding_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts per founding-year cohort."""
    return fund.founding_cohort_funnel(_funding(spark, data_dir))


def country_sector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's share of its country's funding."""
    return fund.country_sector_share(_cells(spark, data_dir))


def top_companies_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-funded companies per sector."""
    return fund.top_companies_by_sector(_funding(spark, data_dir))


def funding_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of funding per sector."""
    return fund.funding_percentiles(_funding(spark, data_dir))


def funding_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each funding data rule."""
    return fund.funding_quality_report(_funding(spark, data_dir))


def duplicate_funding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names counted in more than one sector-country cell."""
    return fund.duplicate_funding_records(_funding(spark, data_dir))
