"""Jobs without a SQL formulation, checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest

from venturelens.operators import funding as fund
from venturelens.operators import headlines as hl
from venturelens.operators import reports as rep
from venturelens.operators.news_sentiment import headline_sentiment_scores, rolling_sentiment_index
from venturelens.sources.tables import read_table

FOLDERS = ["odd", "sf0.01"]
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")


def _iso(s):
    if s is None or not ISO.match(s) or s.startswith("0000"):
        return None
    m = re.match(r"^(.*?:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$", s)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    try:
        base = dt.datetime.fromisoformat(m.group(1) + "." + frac + m.group(3).replace("Z", "+00:00"))
    except ValueError:
        return None
    return base.astimezone(dt.timezone.utc)


def _canon(u):
    if u is None:
        return None
    s = u.strip(WS)
    if s == "":
        return None
    s = re.split(r"[?#]", s, maxsplit=1)[0]
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", s)
    if m:
        s = m.group(0).lower() + s[m.end():]
    if s.endswith("/"):
        s = s[:-1]
    return s or None


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_stories_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.run_day: (r.stories, r.rows) for r in hl.approx_distinct_stories(read_table(spark, d, "raw_headlines")).collect()}
    raw = pd.read_parquet(f"{d}/raw_headlines.parquet")
    exact = {}
    for ing_at, url in zip(raw.ingested_at, raw.url):
        ts, c = _iso(ing_at), _canon(url)
        if ts is None or c is None:
            continue
        day = ts.date()
        urls, n = exact.get(day, (set(), 0))
        urls.add(c)
        exact[day] = (urls, n + 1)
    assert set(got) == set(exact)
    for day, (urls, n) in exact.items():
        assert got[day][1] == n
        assert abs(got[day][0] - len(urls)) <= 0.05 * len(urls)


def _rank_ok(values, q, got):
    s = sorted(values)
    target = math.ceil(q * len(s))
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= 0.01 * len(s) for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_quantiles_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    funding = pd.read_parquet(f"{d}/startup_funding.parquet")
    valid = funding[funding.country_code.notna() & (funding.country_code != "") & funding.sector.notna()
                    & (funding.funding_total_usd > 0)]
    for r in fund.funding_percentiles(read_table(spark, d, "startup_funding")).collect():
        vals = valid[valid.sector == r.sector].funding_total_usd.tolist()
        assert r.rows == len(vals)
        assert all(_rank_ok(vals, q, v) for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)))
    scored = pd.read_parquet(f"{d}/news_sentiment.parquet")
    for r in rep.approx_score_quantiles(read_table(spark, d, "news_sentiment")).collect():
        vals = scored[scored.sector == r.sector].sentiment_score.astype("float64").tolist()
        assert r.rows == len(vals)
        assert all(_rank_ok(vals, q, v) for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rolling_index_matches_pandas(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw_df, lex = read_table(spark, d, "raw_headlines"), read_table(spark, d, "lexicon")
    labels = {r.title: r.sentiment_label for r in headline_sentiment_scores(raw_df, lex).collect()}
    got = {r.day: (r.headlines, r.isi) for r in rolling_sentiment_index(raw_df, lex).collect()}
    raw = pd.read_parquet(f"{d}/raw_headlines.parquet").drop_duplicates(["batch_id", "pos"])
    per_day = {}
    for title, ing_at in zip(raw.title, raw.ingested_at):
        ts = _iso(ing_at)
        if ts is None:
            continue
        lab = labels.get(title, "neutral") if title is not None else "neutral"
        n, p, m = per_day.get(ts.date(), (0, 0, 0))
        per_day[ts.date()] = (n + 1, p + (lab == "positive"), m + (lab == "negative"))
    days = sorted(per_day)
    expected = {}
    day = days[0]
    while day <= days[-1]:
        window = [per_day.get(day - dt.timedelta(k), (0, 0, 0)) for k in range(7)]
        n, p, m = (sum(x[i] for x in window) for i in range(3))
        expected[day] = (n, round((p - m) / n * 100, 2) if n else 0.0)
        day += dt.timedelta(1)
    assert got.keys() == expected.keys()
    for k, (n, isi) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(isi, abs=0.0051)
