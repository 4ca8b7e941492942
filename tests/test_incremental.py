"""Jobs that go on from their last call; all headlines, companies and responses are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from venturelens.operators import funding as fund
from venturelens.operators import funding_csv as fcsv
from venturelens.operators.similarity import story_clusters
from venturelens.plans import incremental as inc
from venturelens.plans import jobs, market
from venturelens.sources.calls import Calls
from venturelens.sources.files import FUNDING_CSV_COLUMNS

APRIL, MAY, JUNE = (dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (4, 5, 6))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def breaking(monkeypatch):
    """Lets the next call break off when all its tables are written but not yet recorded."""
    def break_off(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(Calls, "record", lambda self: (_ for _ in ()).throw(OSError("executor lost")))
            with pytest.raises(OSError):
                job(*args)
    return break_off


def _payloads(spark, runs):
    bodies = {run: json.dumps({"articles": [{"title": t, "url": "u"} for t in titles]}) if titles is not None else '{"art'
              for run, titles in runs.items()}
    return spark.createDataFrame([(run, "c1", dt.datetime(2024, 3, run), 200, body) for run, body in bodies.items()],
                                 "batch_id long, collector string, requested_at timestamp, http_status int, body string")


def test_news_cycle_resumes(spark, scratch_dir, breaking):
    lexicon = spark.createDataFrame([("great", 3.0), ("bad", -3.0)], "token string, valence double")
    first, second = {1: ["great news", "bad news", "great news"], 2: None}, {3: ["[Removed]"], 4: ["plain", "bad day"]}
    state = scratch_dir + "/state"
    breaking(inc.resume_news_cycle, _payloads(spark, {9: ["never seen again"]}), lexicon, state, APRIL)
    one = _rows(inc.resume_news_cycle(_payloads(spark, first), lexicon, state, APRIL))
    assert [r[:3] + r[4:] for r in one] == [(1, 0, "great news", "positive", "other", "2024-04-01 00:00:00"),
                                            (1, 1, "bad news", "negative", "other", "2024-04-01 00:00:00")]
    both = _payloads(spark, first | second)
    breaking(inc.resume_news_cycle, both, lexicon, state, MAY)
    assert _rows(Calls(spark, state).added("scored", inc.SCORED).drop("call")) == one
    two = _rows(inc.resume_news_cycle(both, lexicon, state, MAY))
    assert two[:2] == one and [(r[0], r[2], r[6]) for r in two[2:]] == [
        (4, "plain", "2024-05-01 00:00:00"), (4, "bad day", "2024-05-01 00:00:00")]
    assert _rows(inc.resume_news_cycle(both, lexicon, state, JUNE)) == two
    assert _rows(inc.news_cycle_calls(spark, state)) == [(1, 2, 2), (2, 2, 2)]
    chosen = inc.resume_news_cycle(both, lexicon, scratch_dir + "/chosen", APRIL, terms=["bad"], n=1)
    assert [(r[0], r[2]) for r in _rows(chosen)] == [(1, "bad news"), (4, "bad day")]


def test_landing_a_run_keeps_the_others(spark, scratch_dir):
    rows = [(run, 0, f"title {run}", "", "Other", "", "", "", "") for run in (1, 2)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(jobs.ing.HEADLINE_COLUMNS, ("long", "int", *["string"] * 7)))
    for row in rows + rows[:1]:
        jobs.write_headline_batches(spark.createDataFrame([row], schema), scratch_dir + "/landing")
    assert [r[:3] for r in _rows(jobs.read_headline_batches(spark, scratch_dir + "/landing"))] == [r[:3] for r in rows]


def _lines(spark, lines):
    columns = ("line_no", "source_file", *FUNDING_CSV_COLUMNS)
    return spark.createDataFrame([tuple(line.get(c) for c in columns) for line in lines],
                                 ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in columns))


def test_funding_reports_take_corrections(spark, scratch_dir, breaking):
    rng = random.Random(1)
    lines = [{"line_no": i, "source_file": "f", "permalink": rng.choice([None, *"abcdefgh"]),
              "name": rng.choice(["Acme", "Bolt", " Core ", None]), "market": rng.choice(["Software", "Biotech", None]),
              "country_code": rng.choice(["USA", "gbr", ""]), "funding_total_usd": rng.choice(["1,000", "$2,500", "-"]),
              "founded_year": "2010", "seed": rng.choice(["100", None])} for i in range(60)]
    state = scratch_dir + "/state"
    everything = fcsv.consolidate_companies(_lines(spark, lines))
    breaking(inc.update_funding_reports, _lines(spark, lines[40:]), state)
    for part in (lines[40:], lines[:25] + lines[50:], lines[25:40] + lines[25:30]):
        report = inc.update_funding_reports(_lines(spark, part), state)
    assert _rows(report) == _rows(fund.funding_by_sector_country(everything))
    calls = Calls(spark, state)
    assert _rows(calls.current("companies", inc._ddl(everything))) == _rows(everything)
    assert calls.added("without_permalink", "line_no BIGINT").count() == sum(not line["permalink"] for line in lines)
    assert _rows(inc.update_funding_reports(_lines(spark, lines), state)) == _rows(report)
    assert Calls(spark, state).last == calls.last == 3


def test_stories_grow_and_merge(spark, scratch_dir, breaking):
    rng = random.Random(4)
    words = "acme raises new funding round for green battery plant in north today again".split()
    titles = [" ".join(words[:9]), " ".join(words[:10]), " ".join(words[:11]), " ".join(words[:12]), "!!", None,
              *(" ".join(rng.sample(words, rng.randint(1, 12))) for _ in range(60))]
    order = [2, 0, 3, 1, *range(4, len(titles))]  # the title between two stories comes last of the first four
    rows = [(i, 0, titles[t], ["Wire", " Wire ", "", None, "Post"][i % 5], f"2024-01-{i % 28 + 1:02}T00:00:00+00:00")
            for i, t in enumerate(order)]
    schema = "batch_id long, pos int, title string, source string, ingested_at string"
    state = scratch_dir + "/state"
    breaking(inc.track_stories, spark.createDataFrame(rows[:3], schema), state)
    for part in (rows[:3], rows[3:30] + rows[:1], rows[30:]):
        stories = inc.track_stories(spark.createDataFrame(part, schema), state)
    table = spark.createDataFrame(rows, schema)
    told = {r["title"]: r["story"] for r in story_clusters(table).collect()}
    expected = {}
    for _, _, title, source, landed in rows:
        if title and title != "!!":
            one = expected.setdefault(told[title], (set(), [], set()))
            one[0].add(title)
            one[1].append(dt.datetime.fromisoformat(landed).replace(tzinfo=None))
            one[2].update({source.strip()} - {""} if source else ())
    assert _rows(stories) == sorted(((s, len(t), len(at), len(own), min(at), max(at)) for s, (t, at, own) in expected.items()), key=repr)
    assert dict(Calls(spark, state).current("title_stories", "title STRING, story STRING").collect()) == told


def test_market_tables_are_published_together(spark, data_root, monkeypatch):
    data = f"{data_root}/sf0.001"
    with pytest.raises(ValueError):
        market.refresh_market_report(spark, data, sectors=[])
    report = {r["sector"]: r for r in market.refresh_market_report(spark, data).collect()}
    before = {n: _rows(t) for n, t in market.published_market_tables(spark, data).items()}
    assert len(before["report"]) == len(report) > 2 and before["funding_by_country"] and before["rejected_values"]
    chosen = sorted(report)[:2]
    write = Calls.replace

    def fail_late(self, rows, table):
        if table == "rejected_values":
            raise OSError("disk full")
        return write(self, rows, table)

    monkeypatch.setattr(Calls, "replace", fail_late)
    with pytest.raises(OSError):
        market.refresh_market_report(spark, data, sectors=chosen)
    assert {n: _rows(t) for n, t in market.published_market_tables(spark, data).items()} == before
    monkeypatch.setattr(Calls, "replace", write)
    fewer = {r["sector"]: r for r in market.refresh_market_report(spark, data, sectors=chosen).collect()}
    assert {s: tuple(r)[:7] for s, r in fewer.items()} == {s: tuple(report[s])[:7] for s in chosen}
    assert {r["sector"] for r in market.published_market_tables(spark, data)["funding_by_year"].collect()} <= set(chosen)


def test_market_report_values(spark):
    rollup = spark.createDataFrame([("A", 1, 10.0, 10.0), ("B", 2, 90.0, 45.0), ("C", 1, 50.0, 50.0), ("D", 1, 1.0, 1.0)],
                                   "sector string, startup_count long, total_funding double, avg_funding double")
    headlines = spark.createDataFrame(
        [(1, 0, "great", "A"), (1, 1, "great", "A"), (1, 2, "bad", "B"), (1, 3, "plain", "C"), (1, 4, "great", "Other")],
        "batch_id long, pos int, title string, sector string")
    lexicon = spark.createDataFrame([("great", 3.0), ("bad", -3.0)], "token string, valence double")
    got = {r["sector"]: tuple(r)[4:] for r in market.market_report(rollup, market.news_by_sector(headlines, lexicon)).collect()}
    assert got["D"] == (0, None, None, None)
    assert (got["A"][0], got["A"][2:]) == (2, (100.0, True))
    assert got["B"][2:] == (-100.0, False) and got["C"] == (1, 0.0, 0.0, False)
