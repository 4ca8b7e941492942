"""Export lines merged into one record per company."""

from __future__ import annotations

from venturelens.operators.funding_csv import consolidate_companies

COLUMNS = ("line_no", "permalink", "name", "market", "status", "country_code", "funding_total_usd", "founded_at",
           "founded_year", "seed", "round_a", "round_b", "round_c", "round_d")


def _line(no, permalink, **values):
    return tuple({"line_no": no, "permalink": permalink, **values}.get(c) for c in COLUMNS)


def test_each_column_comes_from_the_last_line_that_has_it(spark):
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in COLUMNS)
    # Made-up export lines for the test.
    raw = spark.createDataFrame([
        _line(3, " /Org/Acme ", name="Acme Inc", funding_total_usd="n/a", status=" "),
        _line(1, "/org/acme", name="Acme", funding_total_usd="$1,000", status="Closed ", country_code="usa"),
        _line(2, "/org/acme", name=" ", funding_total_usd="2000", founded_year="2009.0"),
        _line(4, " ", name="Nobody"), _line(5, None, name="No one")], schema)
    (row,) = consolidate_companies(raw).collect()
    assert (row.permalink, row.lines, row.name, row.funding_total_usd) == ("/org/acme", 3, "Acme Inc", 2000.0)
    assert (row.status, row.country_code, row.founded_year, row.seed) == ("closed", "USA", 2009, None)
