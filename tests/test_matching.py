"""Company mentions and near-duplicate titles against brute-force Python versions."""

from __future__ import annotations

import itertools
import os
import random
import re

import pandas as pd
import pytest

from venturelens.operators.companies import company_mentions
from venturelens.operators.similarity import near_duplicate_titles, story_clusters
from venturelens.sources.tables import read_table

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _alnum(ch: str) -> bool:
    return ch.isalpha() or ch.isnumeric()


def brute_mentions(raw: pd.DataFrame, funding: pd.DataFrame) -> set:
    names = {n.strip(WS).lower() for n in funding["name"].dropna()}
    names = {n for n in names if len(n) >= 4}
    rows = raw.drop_duplicates(["batch_id", "pos"]).dropna(subset=["title"])
    found = set()
    for b, p, t in zip(rows.batch_id, rows.pos, rows.title):
        text = t.lower()
        for n in names:
            start = text.find(n)
            while start >= 0:
                end = start + len(n)
                if (start == 0 or not _alnum(text[start - 1])) and (end == len(text) or not _alnum(text[end])):
                    found.add((int(b), int(p), n))
                    break
                start = text.find(n, start + 1)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_company_mentions_match_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {(r.batch_id, r.pos, r.name) for r in company_mentions(
        read_table(spark, d, "raw_headlines"), read_table(spark, d, "startup_funding")).collect()}
    expected = brute_mentions(pd.read_parquet(f"{d}/raw_headlines.parquet"),
                              pd.read_parquet(f"{d}/startup_funding.parquet"))
    assert got == expected


def test_company_mentions_edge_cases(spark):
    # Made-up names and titles for the test.
    funding = spark.createDataFrame([(" Velora ",), ("Velora Labs",), ("AI",), ("(Nova) One",), ("----",)], "name string")
    raw = spark.createDataFrame([
        (1, 0, "Velora Labs raises"), (1, 1, "Veloras grows"), (1, 2, "new (nova) one deal"),
        (1, 3, "x ---- y"), (1, 4, "velora-labs"), (1, 5, None)], "batch_id bigint, pos int, title string")
    got = sorted((r.pos, r.name) for r in company_mentions(raw, funding).collect())
    assert got == [(0, "velora"), (0, "velora labs"), (2, "(nova) one"), (3, "----"), (4, "velora")]


def brute_pairs(titles) -> dict:
    forms = {}
    for t in titles:
        w = re.findall(r"[A-Za-z0-9']+", t.lower())
        if w:
            forms[" ".join(w)] = set(w)
    out = {}
    for a, b in itertools.combinations(sorted(forms), 2):
        inter, union = len(forms[a] & forms[b]), len(forms[a] | forms[b])
        if 5 * inter >= 4 * union:
            out[(a, b)] = inter / union
    return out, forms


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_near_duplicates_and_stories_match_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = read_table(spark, d, "raw_headlines")
    expected, forms = brute_pairs(pd.read_parquet(f"{d}/raw_headlines.parquet").title.dropna().unique())
    got = {(r.title_a, r.title_b): r.similarity for r in near_duplicate_titles(raw).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())
    parent = {k: k for k in forms}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in expected:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    stories = {r.title: r.story for r in story_clusters(raw).collect()}
    assert stories == {k: find(k) for k in forms}


def test_near_duplicates_of_every_length_match_brute_force(spark):
    # Made-up titles for the test, each with copies in which a few words come or go.
    rng, titles = random.Random(3), set()
    for size in (1, 2, 4, 9, 11, 12, 13, 14, 15, 16, 18, 25, 40) * 3:
        words = [f"w{rng.randrange(60)}" for _ in range(size)]
        for changes in range(4):
            copy = list(words)
            for _ in range(changes):
                if rng.random() < 0.5 and len(copy) > 1:
                    copy.pop(rng.randrange(len(copy)))
                else:
                    copy.insert(rng.randrange(len(copy) + 1), f"w{rng.randrange(60)}")
            titles.add(" ".join(copy))
    expected, _ = brute_pairs(titles)
    got = [(r.title_a, r.title_b) for r in near_duplicate_titles(
        spark.createDataFrame([(t,) for t in titles], "title string")).collect()]
    assert len(got) == len(expected) > 50 and set(got) == expected.keys()
