"""Exact per-group quantiles by two-pass selection, against sorting in Python."""

from __future__ import annotations

import math
import random

from venturelens.operators.quantiles import exact_group_quantiles


def _expected(values, q):
    s = sorted(values)
    return s[math.ceil(q * len(s)) - 1]


def test_matches_sorted_selection(spark):
    rng = random.Random(5)
    rows = [("hot", rng.choice([rng.uniform(-50, 900), 12.5, 12.5])) for _ in range(3000)]
    rows += [("one", 7.0), ("pair", 1.0), ("pair", 2.0)]
    rows += [("wide", rng.uniform(0, 10_000)) for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_group_quantiles(df, "g", "v", [0.5, 0.9], ["p50", "p90"], bin_width=0.25).collect()}
    for g in ("hot", "one", "pair", "wide"):
        values = [v for k, v in rows if k == g]
        assert got[g].rows == len(values)
        assert got[g].p50 == _expected(values, 0.5)
        assert got[g].p90 == _expected(values, 0.9)
