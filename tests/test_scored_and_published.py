"""Values of the enrich job, the published report tables and the sentiment of companies in the news."""

from __future__ import annotations

import datetime as dt
import json
from statistics import mean

import pytest

from venturelens.operators.companies import company_news_sentiment
from venturelens.operators.scoring import attach_scores
from venturelens.plans import funding, jobs, reports
from venturelens.session import run_folder

LEXICON = [("great", 3.0), ("loss", -1.5)]


def test_every_record_of_readable_files_is_scored(spark, scratch_dir):
    # Made-up landed files for the test.
    files = [("a.json", json.dumps([{"title": "A great robot"}, {"title": None}, {}])), ("copy.json", json.dumps([{"title": "A great robot"}])),
             ("cut.json", '[{"title": "great"'), ("none.json", None), ("empty.json", "[]")]
    rows = [(name, dt.datetime(2024, 1, 1), content) for name, content in files]
    spark.createDataFrame(rows, "file_name string, landed_at timestamp, content string").write.parquet(f"{scratch_dir}/headline_files.parquet")
    spark.createDataFrame(LEXICON, "token string, valence double").write.parquet(f"{scratch_dir}/lexicon.parquet")
    got = {(r.file_name, r.pos): r for r in jobs.score_headlines(spark, scratch_dir).collect()}
    assert set(got) == {("a.json", 0), ("a.json", 1), ("a.json", 2), ("copy.json", 0)}
    assert got["a.json", 0].sentiment_label == "positive" and got["a.json", 0].sentiment_score == got["copy.json", 0].sentiment_score > 0.5
    assert [(got["a.json", i].title, got["a.json", i].sentiment_score, got["a.json", i].sentiment_label) for i in (1, 2)] == \
        [(None, 0.0, "neutral")] * 2
    assert {r.ingested_at for r in got.values()} == {"2024-07-01 00:00:00"}
    folder = run_folder(spark, "score_headlines", scratch_dir)
    assert {r.file_name for r in spark.read.parquet(f"{folder}/unparseable").collect()} == {"cut.json", "none.json"}
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/report").collect()] == [(4,)]


def test_published_tables_equal_their_reports(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for _ in range(2):  # a second run replaces the tables
        counts = {r.report: r.row_count for r in jobs.publish_reports(spark, data_dir).collect()}
    folder = run_folder(spark, "publish_reports", data_dir)
    made = {"funding_by_sector_country": funding, "sector_trends": funding, "stage_counts": funding,
            "sentiment_distribution": reports, "headline_total": reports}
    assert set(counts) == set(made)
    for name, module in made.items():
        expected = getattr(module, name)(spark, data_dir).collect()
        stored = spark.read.parquet(f"{folder}/{name}").collect()
        assert sorted(map(str, stored)) == sorted(map(str, expected)) and counts[name] == len(expected) > 0


def test_company_sentiment_is_the_mean_over_its_headlines(spark):
    # Made-up headlines and companies for the test.
    titles = ["Acmelab has a great year", "Acmelab books a loss", "Acmelab and Zetaworks merge", "great Zetaworksly news", None]
    raw = [(1, i, t) for i, t in enumerate(titles)] + [(1, 0, titles[0])]
    companies = [(" Acmelab ", 100.0), ("acmelab", 50.0), ("ACMELAB", -1.0), ("Zetaworks", None), ("Unnamed", 9.0)]
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double")
    headlines = spark.createDataFrame(raw, "batch_id bigint, pos int, title string")
    scores = {r.pos: r.sentiment_score for r in attach_scores(headlines.distinct(), lexicon).collect()}
    got = {r.name: tuple(r)[1:] for r in company_news_sentiment(
        headlines, spark.createDataFrame(companies, "name string, funding_total_usd double"), lexicon).collect()}
    assert got == {"acmelab": (3, pytest.approx(mean(scores[i] for i in (0, 1, 2))), 150.0), "zetaworks": (1, pytest.approx(scores[2]), 0.0)}
    assert scores[0] > 0 > scores[1]
