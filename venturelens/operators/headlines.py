"""Operators over flat landed headline records.

Landed rows carry ``batch_id`` (the run) and ``pos`` (position in the run).  A run
landed twice yields identical rows, so most operators first keep one row per
``(batch_id, pos)`` with :func:`~venturelens.operators.common.distinct_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venturelens.functions.sectors import broad_sector, fine_sector
from venturelens.functions.text import lower_words, strip_outer
from venturelens.functions.times import (hours_between, parse_iso_instant, publication_time,
                                         utc_date)
from venturelens.functions.urls import canonical_url
from venturelens.operators.common import distinct_rows
from venturelens.operators.quantiles import exact_group_quantiles

def with_run_time(rows: DataFrame) -> DataFrame:
    """Add ``run_ts`` (ingested_at read as ISO-8601 with offset) and its UTC ``run_day``."""
    ts = parse_iso_instant(F.col("ingested_at"))
    return rows.withColumn("run_ts", ts).withColumn("run_day", utc_date(F.col("run_ts")))


def source_name(col: str = "source", unknown: str | None = "(unknown)"):
    """Publisher name stripped of outer white space; NULL or empty becomes ``unknown``."""
    s = strip_outer(F.col(col))
    return F.when(s.isNull() | (s == ""), F.lit(unknown)).otherwise(s)


# --- sector tags -----------------------------------------------------------------

def broad_sector_tags(raw: DataFrame, match: str = "substring") -> DataFrame:
    """Broad sector of every distinct landed row from its title and description.

    ``match="word"`` only accepts keywords not touched by a letter or digit, which
    avoids hits such as 'ai' inside 'raises'.  The stored sector is ignored.
    """
    return distinct_rows(raw.select(
        "batch_id", "pos", broad_sector(F.col("title"), F.col("description"), match).alias("broad_sector")))


def fine_sector_tags(raw: DataFrame) -> DataFrame:
    """Fine sector of every distinct landed row from its title alone."""
    return distinct_rows(raw.select("batch_id", "pos", fine_sector(F.col("title")).alias("fine_sector")))


def taxonomy_crosswalk(raw: DataFrame) -> DataFrame:
    """Headlines per (broad, fine) sector pair: where the two taxonomies disagree."""
    rows = distinct_rows(raw.select("batch_id", "pos",
                                    broad_sector(F.col("title"), F.col("description")).alias("broad_sector"),
                                    fine_sector(F.col("title")).alias("fine_sector")))
    return rows.groupBy("broad_sector", "fine_sector").agg(F.count(F.lit(1)).alias("headlines"))


def sector_tag_drift(raw: DataFrame) -> DataFrame:
    """Per stored sector: how many rows today's broad rule tags the same way."""
    stored = strip_outer(F.col("sector"))
    stored = F.when(stored.isNull() | (stored == ""), F.lit("(none)")).otherwise(stored)
    tagged = distinct_rows(raw.select("batch_id", "pos", stored.alias("stored"),
                                      broad_sector(F.col("title"), F.col("description")).alias("_now")))
    agg = tagged.groupBy("stored").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_if(F.col("stored") == F.col("_now")).alias("agree"))
    return agg.withColumn("agree_share", F.col("agree") / F.col("rows"))


# --- title deduplication ---------------------------------------------------------

def dedup_titles(raw: DataFrame) -> DataFrame:
    """First row per (run, stripped title), as ingest keeps it.

    Titles compare exactly (case-sensitive); empty titles are dropped.  A grouped
    minimum of ``pos`` replaces a sorted window, so Spark combines rows map-side
    and a story repeated many times in one run costs no sort.
    """
    t = strip_outer(F.col("title"))
    rows = raw.select("batch_id", "pos", t.alias("title")) \
        .filter(F.col("title").isNotNull() & (F.col("title") != ""))
    return rows.groupBy("batch_id", "title").agg(F.min("pos").alias("pos")) \
        .select("batch_id", "pos", "title")


def dedup_titles_global(raw: DataFrame) -> DataFrame:
    """One row per stripped title across all runs: the earliest landed, with its copies.

    Earliest is by ingest instant (unreadable last), then batch_id, then pos; copies
    counts the distinct landed rows of the title.  Both come from one grouped
    aggregate, partially combined before the shuffle.
    """
    t = strip_outer(F.col("title"))
    ts = parse_iso_instant(F.col("ingested_at"))
    rows = distinct_rows(raw.select("batch_id", "pos", t.alias("title"), ts.alias("ts")))
    keyed = rows.select("title", F.struct(F.col("ts").isNull().alias("a"), F.col("ts").alias("b"),
                                          F.col("batch_id").alias("batch_id"),
                                          F.col("pos").alias("pos")).alias("_k")) \
        .filter(F.col("title").isNotNull() & (F.col("title") != ""))
    agg = keyed.groupBy("title").agg(F.min("_k").alias("_k"), F.count(F.lit(1)).alias("copies"))
    return agg.select("title", F.col("_k.batch_id").alias("batch_id"), F.col("_k.pos").alias("pos"),
                      "copies")


# --- publication and landing times ------------------------------------------------

def parse_publication_times(raw: DataFrame) -> DataFrame:
    """Publication time of every distinct row as a UTC instant, with a status."""
    parsed = publication_time(F.col("published_at"))
    return distinct_rows(raw.select("batch_id", "pos", parsed["published_ts"].alias("published_ts"),
                                    parsed["status"].alias("status")))


def publication_lags(raw: DataFrame) -> DataFrame:
    """Distinct rows with a valid publication time and a readable run time, with lag."""
    parsed = publication_time(F.col("published_at"))
    run_ts = parse_iso_instant(F.col("ingested_at"))
    out = raw.select("batch_id", "pos", "source", parsed["status"].alias("_status"),
                     hours_between(run_ts, parsed["published_ts"]).alias("lag_hours"))
    ok = out.filter((F.col("_status") == "ok") & F.col("lag_hours").isNotNull()).drop("_status")
    return distinct_rows(ok)


def publication_lag(raw: DataFrame, late_hours: float = 48.0, bin_hours: float = 1 / 60) -> DataFrame:
    """Per publisher: rows, exact median and 90th percentile of lag, late and future shares.

    The percentiles are exact; they are selected from per-minute lag counts first
    and then from the rows of one minute (see
    :func:`venturelens.operators.quantiles.exact_group_quantiles`), so a publisher
    with a large share of all rows is never sorted in a single task.
    """
    lags = publication_lags(raw).select(source_name().alias("source"), "lag_hours")
    shares = lags.groupBy("source").agg(
        F.avg((F.col("lag_hours") > late_hours).cast("double")).alias("late_share"),
        F.avg((F.col("lag_hours") < 0).cast("double")).alias("future_share"))
    quantiles = exact_group_quantiles(lags, "source", "lag_hours", [0.5, 0.9], ["median_lag", "p90_lag"],
                                      bin_width=bin_hours)
    return quantiles.join(shares, "source").select(
        "source", F.col("rows").cast("long").alias("rows"), "median_lag", "p90_lag", "late_share", "future_share")


def late_headlines(raw: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Rows published more than ``late_hours`` before their run ('late') or after it ('future')."""
    lags = publication_lags(raw)
    kind = F.when(F.col("lag_hours") > late_hours, F.lit("late")).when(F.col("lag_hours") < 0, F.lit("future"))
    return lags.select("batch_id", "pos", "lag_hours", kind.alias("kind")).filter(F.col("kind").isNotNull())


# --- URLs and stories ---------------------------------------------------------------

def canonical_url_dedup(raw: DataFrame) -> DataFrame:
    """One row per canonical article URL: first run, landed rows and runs."""
    rows = distinct_rows(raw.select("batch_id", "pos", canonical_url(F.col("url")).alias("canonical_url")))
    keyed = rows.filter(F.col("canonical_url").isNotNull())
    return keyed.groupBy("canonical_url").agg(
        F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("batches"))


def approx_distinct_stories(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct canonical URLs landed per day, with the exact row count.

    HyperLogLog++ sketches merge across partitions, so the full history costs one
    small aggregate per day.  Repeated landings count in ``rows``.
    """
    rows = with_run_time(raw.select("url", "ingested_at"))
    keyed = rows.select("run_day", canonical_url(F.col("url")).alias("_u")) \
        .filter(F.col("run_day").isNotNull() & F.col("_u").isNotNull())
    return keyed.groupBy("run_day").agg(F.approx_count_distinct("_u", rsd).alias("stories"),
                                        F.count(F.lit(1)).alias("rows"))


def story_bursts(raw: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Sessions of landings per title, split where the quiet gap exceeds ``gap_hours``.

    Landings are first summarised per (title, time bucket ``gap_hours`` wide): inside
    one bucket every gap is shorter than the limit, so a bucket never splits.  That
    summary is a plain aggregate combined map-side, so a story landed a million times
    is reduced before any shuffle; only the few bucket rows per title are ordered to
    find the session breaks.
    """
    gap_micros = int(gap_hours * 3_600_000_000)
    t = strip_outer(F.col("title"))
    ts = parse_iso_instant(F.col("ingested_at"))
    timed = distinct_rows(raw.select("batch_id", "pos", t.alias("title"), ts.alias("ts"))) \
        .filter(F.col("title").isNotNull() & (F.col("title") != "") & F.col("ts").isNotNull())
    days = timed.groupBy("title", F.floor(F.unix_micros("ts") / F.lit(gap_micros)).alias("_day")) \
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("title").orderBy("_day")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w))
    flagged = days.withColumn("_new", F.when(gap > F.lit(gap_micros), 1).otherwise(0))
    sessions = flagged.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("title", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_rows").cast("long").alias("rows")).drop("_session")


def top_sources_daily(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` publishers with most distinct landed rows per UTC day of landing."""
    rows = distinct_rows(with_run_time(raw.select("batch_id", "pos", "source", "ingested_at")).select(
        "batch_id", "pos", "run_day", source_name(unknown=None).alias("source")))
    named = rows.filter(F.col("run_day").isNotNull() & F.col("source").isNotNull())
    counts = named.groupBy("run_day", "source").agg(F.count(F.lit(1)).alias("headlines"))
    w = Window.partitionBy("run_day").orderBy(F.desc("headlines"), F.asc("source"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k) \
        .select("run_day", "rank", "source", "headlines")


def trending_terms(raw: DataFrame, min_count: int = 20, min_ratio: float = 3.0,
                   baseline_days: int = 7, min_length: int = 4) -> DataFrame:
    """Words whose daily headline count jumps to ``min_ratio`` x their trailing mean.

    count(w, d) counts rows of day d whose title has word w; the baseline is the mean
    count over the ``baseline_days`` days before d, missing days as 0.  The trailing
    window is a range frame over day numbers per word, on the aggregated counts.
    """
    rows = distinct_rows(with_run_time(raw.select("batch_id", "pos", "title", "ingested_at"))
                         .select("batch_id", "pos", "title", "run_day"))
    words = F.array_distinct(F.filter(lower_words(F.col("title")), lambda w: F.length(w) >= min_length))
    exploded = rows.filter(F.col("run_day").isNotNull()) \
        .select("run_day", F.explode(words).alias("word"))
    counts = exploded.groupBy("run_day", "word").agg(F.count(F.lit(1)).alias("count"))
    frame = Window.partitionBy("word").orderBy(F.unix_date("run_day")).rangeBetween(-baseline_days, -1)
    with_base = counts.withColumn(
        "baseline", F.coalesce(F.sum("count").over(frame), F.lit(0)).cast("double") / F.lit(float(baseline_days)))
    out = with_base.filter((F.col("count") >= min_count) & (F.col("baseline") > 0)) \
        .withColumn("ratio", F.col("count") / F.col("baseline"))
    return out.filter(F.col("ratio") >= min_ratio).select("run_day", "word", "count", "baseline", "ratio")
