"""Lexicon entries of several words; the headlines and entries written out here are made up."""

from __future__ import annotations

import random

from venturelens.operators.scoring import ScoringRules, attach_scores

PHRASES = ScoringRules(longest_entry=3)


def _scores(spark, titles, entries, rules):
    lexicon = spark.createDataFrame(list(entries.items()), "token string, valence double")
    rows = spark.createDataFrame(list(enumerate(titles)), "pos int, title string")
    return {r["pos"]: (r["sentiment_score"], r["sentiment_label"]) for r in attach_scores(rows, lexicon, rules=rules).collect()}


def test_longest_entry_counts_as_one_word(spark):
    rng = random.Random(8)
    vocabulary = "up down deal falls through big".split()
    entries = {"up": 1.0, "deal": 2.0, "falls": -1.0, "deal falls": -2.5, "deal falls through": -3.0, "falls through": -2.0,
               "big deal": 1.5, "up up": 3.0}
    titles = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(150)] + [None, "BIG Deal today", "no big deal"]
    joined = []
    for title in titles:  # the same titles with every entry written as one made-up word
        words, out = (title or "").split(" "), []
        while words:
            size = next((n for n in (3, 2) if " ".join(words[:n]).lower() in entries and len(words) >= n), 1)
            out.append("x".join(words[:size]))
            words = words[size:]
        joined.append(None if title is None else " ".join(out))
    single = {e.replace(" ", "x"): v for e, v in entries.items()}
    # 'BIGxDeal' is mixed case like 'BIG Deal', so capitals count alike.
    assert _scores(spark, titles, entries, PHRASES) == _scores(spark, joined, single, ScoringRules())


def test_single_words_score_as_before(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_headlines.parquet").select("title").distinct()
    lexicon = spark.read.parquet(f"{data_root}/sf0.001/lexicon.parquet").filter("token NOT LIKE '% %'")
    assert attach_scores(raw, lexicon, rules=PHRASES).exceptAll(attach_scores(raw, lexicon)).isEmpty()
