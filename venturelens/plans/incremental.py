"""Jobs that go on from where their last call stopped.

Each takes what was delivered since then, a folder for its state, and returns its result as
of this call.  See :mod:`venturelens.sources.calls` for what happens when a call breaks off.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.operators import enrich as en
from venturelens.operators import funding as fund
from venturelens.operators import funding_csv as fcsv
from venturelens.operators import ingest as ing
from venturelens.functions.times import parse_iso_instant
from venturelens.operators import similarity as sim
from venturelens.operators.common import distinct_rows
from venturelens.operators.components import component_labels
from venturelens.operators.headlines import source_name
from venturelens.plans.jobs import read_headline_batches, write_headline_batches
from venturelens.session import cut_lineage
from venturelens.sources.calls import Calls

SCORED = ("batch_id BIGINT, pos INT, title STRING, sentiment_score FLOAT, sentiment_label STRING, sector STRING, "
          "ingested_at STRING")
RUNS = "batch_id BIGINT, articles_fetched BIGINT, headlines_kept BIGINT, ingested_at STRING"

CELLS = ("sector STRING, country_code STRING, startup_count BIGINT, total_funding DOUBLE, avg_funding DOUBLE, "
         + ", ".join(f"{c} DOUBLE" for c in fund.STAGE_TOTALS))
COVERAGE = "title STRING, source STRING, headlines BIGINT, first_landed TIMESTAMP, last_landed TIMESTAMP"
MEETING_KEYS = "title STRING, n INT, partner INT, key STRING"
STORIES = "story STRING, titles BIGINT, headlines BIGINT, sources BIGINT, first_landed TIMESTAMP, last_landed TIMESTAMP"


def resume_news_cycle(payloads: DataFrame, lexicon: DataFrame, state: str, run_time: datetime | None = None,
                      terms: Sequence[str] | None = None, n: int | None = None) -> DataFrame:
    """Ingest and score the runs in ``payloads`` that no earlier call has seen.

    New runs land as one headline file each under ``<state>/landing``, which scoring reads;
    responses that do not parse are set aside under ``<state>/rejected``.  Earlier runs keep
    their rows and time stamps.  With ``terms`` or ``n`` only the latest matching articles of
    a run are taken.  Returns the scored table with all runs so far.
    """
    calls = Calls(payloads.sparkSession, state)
    known = calls.added("runs", RUNS).select("batch_id")
    fresh = payloads.join(known, "batch_id", "left_anti")
    runs = cut_lineage(fresh.select("batch_id").distinct())
    if not runs.isEmpty():
        landing = f"{state}/landing/call={calls.last + 1}"
        write_headline_batches(ing.ingest_headlines(fresh, terms, n), landing, whole=True)
        landed = read_headline_batches(calls.spark, landing)
        calls.add(ing.rejected_responses(fresh), "rejected")
        calls.add(en.enrich(landed.select("batch_id", "pos", "title"), lexicon, run_time)
                  .select("batch_id", "pos", *en.SCORED_COLUMNS), "scored")
        calls.add(ing.ingest_report(fresh, landed), "runs")
        calls.record()
    return calls.added("scored", SCORED).drop("call")


def news_cycle_calls(spark: SparkSession, state: str) -> DataFrame:
    """Runs and headlines that each call of :func:`resume_news_cycle` added."""
    return Calls(spark, state).added("runs", RUNS).groupBy("call").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("headlines_kept").alias("headlines"))


def update_funding_reports(lines: DataFrame, state: str) -> DataFrame:
    """Take newly delivered export lines into the company table and the reports on it.

    A company is kept as its last known values with their line numbers, so old and new lines
    merge in any order and figures that are corrected leave the cell they were in.  Lines that
    were delivered before are skipped.  Each call replaces the tables ``companies``,
    ``sector_trends``, ``stage_counts`` and ``funding_by_sector_country``, which is returned;
    lines without a permalink are set aside.
    """
    calls = Calls(lines.sparkSession, state)
    known = calls.added("lines", "line_no BIGINT").select("line_no")
    fresh = cut_lineage(lines.join(known, "line_no", "left_anti").dropDuplicates(["line_no"]))
    if not calls.last or not fresh.isEmpty():
        new = fcsv.company_values(fresh)
        values = calls.replace(fcsv.merge_companies(new.unionByName(calls.current("values", _ddl(new)))), "values")
        companies = calls.replace(fcsv.company_records(values), "companies")
        calls.add(fresh.filter(fcsv.company_key().isNull()), "without_permalink")
        for report in (fund.sector_trends, fund.stage_counts, fund.funding_by_sector_country):
            calls.replace(report(companies), report.__name__)
        calls.add(fresh.select("line_no"), "lines")
        calls.record()
    return calls.current("funding_by_sector_country", CELLS)


def track_stories(headlines: DataFrame, state: str) -> DataFrame:
    """Take newly landed runs into the stories told so far.

    New titles probe the stored keys on which near copies meet, so known titles are not
    compared again.  A title that is like titles of several stories merges them.  Words are
    ordered by their frequency in the first call, which any order would do for that stays the
    same.  Runs that were delivered before are skipped.  ``<state>/title_stories`` has every
    title's story, which is named after its smallest title.  Returns one row per story.
    """
    calls = Calls(headlines.sparkSession, state)
    known = calls.added("runs", "batch_id BIGINT").select("batch_id")
    rows = headlines.join(known, "batch_id", "left_anti").select(
        "batch_id", "pos", sim.normal_form(F.col("title")).alias("title"), source_name(unknown=None).alias("source"),
        parse_iso_instant(F.col("ingested_at")).alias("landed"))
    fresh = cut_lineage(distinct_rows(rows.filter(F.col("title") != "")))
    if not fresh.isEmpty():
        coverage = calls.add(fresh.groupBy("title", "source").agg(
            F.count(F.lit(1)).alias("headlines"), F.min("landed").alias("first_landed"),
            F.max("landed").alias("last_landed")), "coverage")
        before = calls.current("title_stories", "title STRING, story STRING")
        titles = cut_lineage(sim.title_nodes(coverage).join(before, "title", "left_anti"))
        words = calls.added("words", "word STRING, df BIGINT") if calls.last else \
            calls.add(sim.word_frequencies(titles), "words")
        keys = calls.add(sim.meeting_keys(titles, words.select("word", "df")), "keys")
        stored = calls.added("keys", MEETING_KEYS).drop("call")
        pairs = sim.near_pairs(keys, keys.unionByName(stored)).unionByName(sim.near_pairs(stored, keys))
        stories = before.unionByName(titles.select("title", F.col("title").alias("story")))
        ends = [stories.select(F.col("title").alias(f"title_{e}"), F.col("story").alias(n)) for e, n in (("a", "src"), ("b", "dst"))]
        links = pairs.join(ends[0], "title_a").join(ends[1], "title_b").select("src", "dst").filter("src != dst").distinct()
        labels = component_labels(links).select(F.col("node").alias("story"), "label")
        now = calls.replace(stories.join(labels, "story", "left")
                            .select("title", F.coalesce("label", "story").alias("story")), "title_stories")
        everything = calls.added("coverage", COVERAGE).drop("call").unionByName(coverage)
        calls.replace(everything.join(now, "title").groupBy("story").agg(
            F.count_distinct("title").alias("titles"), F.sum("headlines").alias("headlines"),
            F.count_distinct("source").alias("sources"), F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed")), "stories")
        calls.add(fresh.select("batch_id").distinct(), "runs")
        calls.record()
    return calls.current("stories", STORIES)


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
