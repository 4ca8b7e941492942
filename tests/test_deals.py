"""Deals in headlines against a plain Python reading; the headlines written out here are made up."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from venturelens.operators.deals import reported_deals
from venturelens.plans import news

UNITS = {"k": 3, "thousand": 3, "m": 6, "million": 6, "b": 9, "billion": 9}


def _whole(words, text):
    return re.search(rf"(?<![^\W_])(?:{words})(?![^\W_])", text)


def _plain(title):
    low = (title or "").lower()
    verb = _whole("raises|raised|closes|closed|secures|secured", low)
    if not verb:
        return None
    name, after = re.split("[:—]", low[:verb.start()])[-1].strip(), low[verb.end():]
    money = re.search(r"\$([0-9]{1,6}(?:\.[0-9]+)?) ?(thousand|million|billion|k|m|b)(?![^\W_])", after)
    stage = _whole("seed|series [a-d]", after)
    if not name or not money:
        return None
    dollars = (Decimal(money[1]) * 10 ** UNITS[money[2]]).quantize(Decimal(1), ROUND_HALF_UP)
    return name, stage[0].title() if stage else "Unstated", int(dollars)


CASES = {
    "Acme raises $12.5M in Series A": ("acme", "Series A", 12_500_000),
    "Update: Exclusive — Acme Labs closed a $3 billion series d, not seed": ("acme labs", "Series D", 3_000_000_000),
    "ACME secures $1.2345k": ("acme", "Unstated", 1235),
    "Acme raises $5 then $7 million": ("acme", "Unstated", 7_000_000),
    "Acme raises $5  million": None, "Acme raises $1234567m": None, "Acme raises $5mm": None, "Acme praises $5m": None,
    "raises $5m": None, "Acme: raises $5m": None, "Acme gets $5m": None, "Seed Co raised $9m seedling Series E": ("seed co", "Unstated", 9_000_000),
    "Acme raises $0.5k, closes $4b": ("acme", "Unstated", 500), None: None, "": None, "é raises $5mé $6m": ("é", "Unstated", 6_000_000),
}


def test_deals_are_read_by_position(spark):
    rows = [(i, 0, t, "2024-01-02T00:00:00Z" if i % 2 else None) for i, t in enumerate(CASES)]
    raw = spark.createDataFrame(rows + rows[:3], "batch_id long, pos int, title string, published_at string")
    funding = spark.createDataFrame([(" Acme ", 5.0), ("acme", 7.0), ("acme", -1.0), (None, 1.0)], "name string, funding_total_usd double")
    found = reported_deals(raw, funding).collect()
    assert {t: _plain(t) for t in CASES} == CASES
    assert sorted(tuple(r)[:3] for r in found) == sorted(d for d in CASES.values() if d)
    assert {r["known_funding"] for r in found if r["name"] == "acme"} == {12.0}
    assert {r["known_funding"] for r in found if r["name"] != "acme"} == {0.0} and {r["headlines"] for r in found} == {1}


@pytest.mark.parametrize("size", ["sf0.01"])
def test_table_deals_match_plain_reading(spark, data_root, size):
    raw = spark.read.parquet(f"{data_root}/{size}/raw_headlines.parquet").select("batch_id", "pos", "title").distinct().collect()
    counts = defaultdict(int)
    for row in raw:
        if deal := _plain(row["title"]):
            counts[deal] += 1
    assert {tuple(r)[:3]: r["headlines"] for r in news.reported_deals(spark, f"{data_root}/{size}").collect()} == counts
