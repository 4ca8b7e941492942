"""Physical plan checks: work stays in the JVM, scans are pruned, small sides broadcast."""

from __future__ import annotations

import os

import pytest

from venturelens.plans import funding, news, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def d(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [news.headline_sentiment_scores, news.batch_sentiment_index,
                                 news.company_mentions, news.near_duplicate_titles, news.trending_terms,
                                 news.publication_lag, reports.market_snapshot])
def test_no_python_evaluation(spark, d, job):
    plan = _plan(job(spark, d))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, d):
    plan = _plan(funding.stage_counts(spark, d))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<seed:double,round_a:double,round_b:double,round_c:double,round_d:double>" in scan


def test_sector_trends_filter_reaches_scan(spark, d):
    plan = _plan(funding.sector_trends(spark, d))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "GreaterThanOrEqual(founded_year,2000)" in scan


def test_lexicon_is_broadcast(spark, d):
    plan = _plan(news.headline_sentiment_scores(spark, d))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
