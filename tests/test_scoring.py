"""Lexicon scoring rules, checked on hand-worked titles."""

from __future__ import annotations

import pytest

from venturelens.operators.scoring import attach_scores, score_titles, sentiment_label

# Invented weights for the tests only.
LEXICON = [("wins", 2.5), ("great", 3.0), ("good", 2.0), ("raises", 1.0),
           ("fraud", -3.0), ("loss", -1.5), ("risks", -1.0)]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double")


@pytest.mark.parametrize("title, expected", [
    ("Steel mill posts great quarter", 0.6124),
    ("Steel mill posts GREAT quarter!", 0.7206),
    ("Steel mill posts very good quarter", 0.5095),
    ("Steel mill is not good", -0.357),
    ("Steel mill looks good but risks loss", -0.5789),
    ("Steel mill opens office", 0.0),
    ("Steel mill isn't good", -0.357),
    ("", 0.0),
    ("   ", 0.0),
    ("GREAT", 0.6124),
    ("Steel mill posts great quarter!!!!!!", round((3 + 4 * 0.292) / ((3 + 4 * 0.292) ** 2 + 15) ** 0.5, 4)),
    ("slightly good", round((2 - 0.293) / ((2 - 0.293) ** 2 + 15) ** 0.5, 4)),
])
def test_scores(spark, lexicon, title, expected):
    titles = spark.createDataFrame([(title,)], "title string")
    row = score_titles(titles, lexicon).collect()[0]
    assert row.sentiment_score == pytest.approx(expected, abs=1e-6)


def test_labels(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (0.0,), (-0.0499,), (None,)], "s float")
    got = [r.l for r in df.select(sentiment_label(df.s).alias("l")).collect()]
    assert got == ["positive", "negative", "neutral", "neutral", "neutral", None]


def test_attach_scores_null_title(spark, lexicon):
    rows = spark.createDataFrame([(1, "great"), (2, None), (3, "great")], "id int, title string")
    got = {r.id: (r.sentiment_score, r.sentiment_label) for r in attach_scores(rows, lexicon).collect()}
    assert got[2] == (0.0, "neutral")
    assert got[1] == got[3] and got[1][1] == "positive"


def _python_score(title: str, lex: dict) -> float:
    """Straightforward per-title version of the scoring rules, for comparison."""
    import math
    import re
    from decimal import ROUND_HALF_UP, Decimal

    boosters = {"very", "really", "extremely", "hugely", "highly"}
    dampeners = {"slightly", "somewhat", "barely"}
    negators = {"not", "no", "never", "without"}
    toks = re.findall(r"[A-Za-z0-9']+", title)
    low = [t.lower() for t in toks]
    mixed = bool(re.search(r"[^\W\d_]", title)) and any(c.islower() for c in title)
    but = low.index("but") if "but" in low else None
    total, hits = 0, 0
    for i, tok in enumerate(toks):
        if low[i] not in lex:
            continue
        hits += 1
        v = lex[low[i]]
        sign = 1.0 if v > 0 else -1.0
        if re.search("[A-Za-z]", tok) and not re.search("[a-z]", tok) and mixed:
            v += 0.733 * sign
        for d, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0 and low[i - d] in boosters:
                v += 0.293 * f * sign
            elif i - d >= 0 and low[i - d] in dampeners:
                v -= 0.293 * f * sign
        negs = sum(1 for d in (1, 2, 3) if i - d >= 0 and (low[i - d] in negators or low[i - d].endswith("n't")))
        v *= (-0.74) ** negs
        if but is not None:
            v *= 0.5 if i < but else (1.5 if i > but else 1.0)
        micro = v * 1e6
        total += int(math.copysign(math.floor(abs(micro) + 0.5), micro))
    if hits == 0:
        return 0.0
    s = total / 1e6
    bangs = min(title.count("!"), 4)
    s = s + 0.292 * bangs if s > 0 else (s - 0.292 * bangs if s < 0 else s)
    c = s / math.sqrt(s * s + 15)
    return float(Decimal(repr(c)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_scores_match_python_rules(spark, data_root, folder):
    import os

    import numpy as np
    import pandas as pd

    from venturelens.operators.news_sentiment import headline_sentiment_scores
    from venturelens.sources.tables import read_table

    d = os.path.join(data_root, folder)
    got = {r.title: r.sentiment_score for r in headline_sentiment_scores(
        read_table(spark, d, "raw_headlines"), read_table(spark, d, "lexicon")).collect()}
    lex = dict(pd.read_parquet(f"{d}/lexicon.parquet")[["token", "valence"]].itertuples(index=False))
    titles = pd.read_parquet(f"{d}/raw_headlines.parquet").title.dropna().unique()
    assert set(got) == set(titles)
    bad = [(t, got[t], _python_score(t, lex)) for t in titles
           if got[t] != np.float32(_python_score(t, lex))]
    assert not bad, bad[:5]
    assert all(-1.0 <= v <= 1.0 for v in got.values())
