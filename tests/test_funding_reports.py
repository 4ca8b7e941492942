"""Funding report operators on a hand-worked table, including dirty rows."""

from __future__ import annotations

import pytest

from venturelens.operators import funding as fund

# Invented funding records for the test.
ROWS = [
    ("a", "Technology", "USA", 100.0, 2000, 10.0, 0.0, 0.0, 0.0, 0.0),
    ("a", "Technology", "USA", 300.0, 2015, 0.0, 20.0, 0.0, 0.0, 0.0),
    ("a", "Technology", "GBR", 260.0, 1999, 0.0, 0.0, 30.0, 0.0, 0.0),
    ("b", "Fintech", "USA", 660.0, 2016, 5.0, 5.0, 0.0, 0.0, None),
    ("c", "Other", "USA", 900.0, 2010, 1.0, 0.0, 0.0, 0.0, 0.0),
    ("d", "Fintech", "", 50.0, 2010, 0.0, 0.0, 0.0, 7.0, 0.0),
    ("e", None, "USA", 70.0, 2010, 2.0, 0.0, 0.0, 0.0, 0.0),
    ("f", "Fintech", "USA", 0.0, 2010, 0.0, 0.0, 0.0, 0.0, 9.0),
    (None, "Healthcare", "IND", 1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0),
]
SCHEMA = ("name string, sector string, country_code string, funding_total_usd double, founded_year int, "
          "seed double, round_a double, round_b double, round_c double, round_d double")


@pytest.fixture()
def funding(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _by(df, key):
    return {getattr(r, key): r for r in df.collect()}


def test_cells(funding):
    cells = fund.funding_by_sector_country(funding).collect()
    assert len(cells) == 5
    tech_usa = [r for r in cells if r.sector == "Technology" and r.country_code == "USA"][0]
    assert (tech_usa.startup_count, tech_usa.total_funding, tech_usa.avg_funding) == (1, 400.0, 200.0)


def test_sector_and_country_rollups(funding):
    cells = fund.funding_by_sector_country(funding)
    sectors = _by(fund.sector_rollup(cells), "sector")
    assert {k: (v.startup_count, v.total_funding, v.avg_funding) for k, v in sectors.items()} == {
        "Technology": (2, 660.0, 230.0), "Fintech": (1, 660.0, 660.0), "Healthcare": (0, 1.0, 1.0)}
    countries = _by(fund.country_rollup(cells), "country_code")
    assert {k: (v.startup_count, v.total_funding, round(v.log_funding, 4)) for k, v in countries.items()} == {
        "USA": (2, 1060.0, 3.0253), "GBR": (1, 260.0, 2.415), "IND": (0, 1.0, 0.0)}


def test_kpis_and_top_sector(funding):
    rollup = fund.sector_rollup(fund.funding_by_sector_country(funding))
    k = fund.funding_kpis(rollup).collect()[0]
    assert (k.total_startups, k.total_funding, round(k.avg_deal_size, 2)) == (3, 1321.0, 440.33)
    assert fund.top_sector(rollup).collect()[0].sector == "Fintech"
    only_health = fund.sector_rollup(fund.funding_by_sector_country(funding), ["Healthcare"])
    assert fund.funding_kpis(only_health).collect()[0].avg_deal_size == 0.0


def test_empty_choice_is_an_error(funding):
    with pytest.raises(ValueError):
        fund.sector_rollup(fund.funding_by_sector_country(funding), [])


def test_trends_counts_and_funnel(funding):
    trends = sorted(tuple(r) for r in fund.sector_trends(funding).collect())
    assert trends == [(2000, "Technology", 100.0), (2010, "Fintech", 50.0), (2015, "Technology", 300.0)]
    counts = fund.stage_counts(funding).collect()[0]
    assert tuple(counts) == (4, 2, 1, 1, 1)
    conv = fund.funnel_conversion(fund.stage_funnel(fund.stage_counts(funding))).orderBy("stage_order").collect()
    assert [r.pct_of_seed for r in conv] == [100.0, 50.0, 25.0, 25.0, 25.0]
    assert [r.stage for r in conv] == ["Seed", "Series A", "Series B", "Series C", "Series D"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert tuple(fund.stage_counts(empty).collect()[0]) == (0, 0, 0, 0, 0)
    conv = fund.funnel_conversion(fund.stage_funnel(fund.stage_counts(empty))).collect()
    assert [r.pct_of_seed for r in conv] == [None] * 5
    kpis = fund.funding_kpis(fund.sector_rollup(fund.funding_by_sector_country(empty))).collect()[0]
    assert tuple(kpis) == (0, 0.0, 0.0)
    assert fund.top_sector(fund.sector_rollup(fund.funding_by_sector_country(empty))).count() == 0


def test_growth_fills_missing_years(funding):
    growth = fund.sector_funding_growth(fund.sector_trends(funding)).collect()
    tech = sorted((r.founded_year, r.total_funding, r.prev_funding, r.growth_pct)
                  for r in growth if r.sector == "Technology")
    assert len(tech) == 16 and tech[0] == (2000, 100.0, None, None)
    assert tech[1] == (2001, 0.0, 100.0, -100.0)
    assert tech[2][3] is None  # after a zero year


def test_quality_report_has_every_rule(funding, spark):
    dup = funding.unionByName(funding.limit(1))
    rules = {r.rule: r.rows for r in fund.funding_quality_report(dup).collect()}
    assert set(rules) == set(fund.QUALITY_RULES)
    assert rules["repeated_row"] == 1
    assert rules["empty_country"] == 1 and rules["null_sector"] == 1 and rules["nonpositive_funding"] == 1
    empty = fund.funding_quality_report(spark.createDataFrame([], SCHEMA)).collect()
    assert len(empty) == 11 and all(r.rows == 0 for r in empty)


def test_rollup_totals_agree(spark, data_root):
    from venturelens.sources.tables import read_table
    funding = read_table(spark, f"{data_root}/sf0.01", "startup_funding")
    cells = fund.funding_by_sector_country(funding)
    s = fund.sector_rollup(cells).agg({"total_funding": "sum", "startup_count": "sum"}).collect()[0]
    c = fund.country_rollup(cells).agg({"total_funding": "sum", "startup_count": "sum"}).collect()[0]
    assert s["sum(startup_count)"] == c["sum(startup_count)"]
    assert s["sum(total_funding)"] == pytest.approx(c["sum(total_funding)"])
