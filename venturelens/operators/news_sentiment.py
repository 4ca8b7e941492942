"""Sentiment roll-ups over landed headlines, and lexicon coverage.

Each distinct landed row takes the score and label of its title (scored once per
distinct title by :mod:`venturelens.operators.scoring`); a NULL title scores 0.0,
neutral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venturelens.functions.sectors import broad_sector
from venturelens.functions.text import lower_words
from venturelens.functions.times import parse_iso_instant, publication_time, utc_date
from venturelens.operators.common import (distinct_rows, index_label,
                                          net_index)
from venturelens.operators.headlines import source_name
from venturelens.operators.scoring import attach_scores, distinct_title_scores


def headline_sentiment_scores(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score and label of every distinct non-NULL title, as stored."""
    return distinct_title_scores(raw.select("title"), lexicon)


def scored_rows(raw: DataFrame, lexicon: DataFrame, *columns) -> DataFrame:
    """Distinct landed rows with their title's score and label.

    ``columns`` (names or expressions over ``raw``) are evaluated before the distinct
    step, so wide inputs such as descriptions are reduced to small derived values
    on the map side and never travel with the scored words.
    """
    rows = distinct_rows(raw.select("batch_id", "pos", "title", *columns))
    return attach_scores(rows, lexicon)


def _index_aggs():
    return [F.count(F.lit(1)).alias("headlines"),
            F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
            F.count_if(F.col("sentiment_label") == "negative").alias("negative")]


def batch_sentiment_index(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment index of every landed run."""
    agg = scored_rows(raw, lexicon).groupBy("batch_id").agg(*_index_aggs())
    return with_index(agg).select("batch_id", "headlines", "positive", "negative", "isi", "isi_label")


def with_index(counts: DataFrame) -> DataFrame:
    """Add ``isi`` and ``isi_label`` to rows holding headlines, positive and negative."""
    out = counts.withColumn("isi", net_index(F.col("positive"), F.col("negative"), F.col("headlines")))
    return out.withColumn("isi_label", index_label(F.col("isi")))


def rolling_sentiment_index(raw: DataFrame, lexicon: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sentiment index for every day from the first to the last run day.

    Each day's counts are sent to the ``days`` days whose window contains it and
    summed there, which is a distributed aggregate rather than a sorted window.
    Days without rows still get a row (index 0.0).
    """
    rows = scored_rows(raw, lexicon, utc_date(parse_iso_instant(F.col("ingested_at"))).alias("run_day")) \
        .filter(F.col("run_day").isNotNull())
    per_day = rows.groupBy(F.unix_date("run_day").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("sentiment_label") == "positive").alias("_p"),
        F.count_if(F.col("sentiment_label") == "negative").alias("_m"))
    spread = per_day.select(F.explode(F.sequence(F.col("_d"), F.col("_d") + F.lit(days - 1))).alias("_t"),
                            "_n", "_p", "_m")
    windows = spread.groupBy("_t").agg(F.sum("_n").alias("headlines"), F.sum("_p").alias("positive"),
                                       F.sum("_m").alias("negative"))
    bounds = per_day.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    grid = bounds.filter(F.col("_lo").isNotNull()) \
        .select(F.explode(F.sequence("_lo", "_hi")).alias("_t"))
    joined = grid.join(windows, "_t", "left")
    headlines = F.coalesce(F.col("headlines"), F.lit(0)).cast("long")
    isi = F.coalesce(net_index(F.col("positive"), F.col("negative"), F.col("headlines")), F.lit(0.0))
    out = joined.select(F.date_from_unix_date("_t").alias("day"), headlines.alias("headlines"), isi.alias("isi"))
    return out.withColumn("isi_label", index_label(F.col("isi")))


def sentiment_by_source(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Headlines, mean score and index per publisher."""
    rows = scored_rows(raw, lexicon, source_name().alias("source"))
    agg = rows.groupBy("source").agg(
        *_index_aggs(), F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"))
    return agg.select("source", "headlines", "mean_score",
                      net_index(F.col("positive"), F.col("negative"), F.col("headlines")).alias("isi"))


def daily_sector_sentiment(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Headlines, mean score and index per UTC publication day and broad sector."""
    parsed = publication_time(F.col("published_at"))
    rows = scored_rows(raw, lexicon,
                       F.when(parsed["status"] == "ok", utc_date(parsed["published_ts"])).alias("day"),
                       broad_sector(F.col("title"), F.col("description")).alias("broad_sector"))
    agg = rows.filter(F.col("day").isNotNull()).groupBy("day", "broad_sector").agg(
        *_index_aggs(), F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"))
    return agg.select("day", "broad_sector", "headlines", "mean_score",
                      net_index(F.col("positive"), F.col("negative"), F.col("headlines")).alias("isi"))


# --- lexicon coverage ----------------------------------------------------------------

def _title_words(raw: DataFrame) -> DataFrame:
    """(title, word) for each distinct word of each distinct non-NULL title."""
    titles = raw.select("title").filter(F.col("title").isNotNull()).distinct()
    return titles.select("title", F.explode(F.array_distinct(lower_words(F.col("title")))).alias("word"))


def lexicon_coverage(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct titles, those with at least one lexicon word, and the share covered."""
    titles = raw.select("title").filter(F.col("title").isNotNull()).distinct()
    lex = lexicon.select(F.col("token").alias("word"))
    covered = _title_words(raw).join(lex, "word", "left_semi").select("title").distinct()
    stacked = titles.agg(F.count(F.lit(1)).alias("titles")).unionByName(
        covered.agg(F.count(F.lit(1)).alias("covered")), allowMissingColumns=True)
    one = stacked.agg(F.coalesce(F.max("titles"), F.lit(0)).cast("long").alias("titles"),
                      F.coalesce(F.max("covered"), F.lit(0)).cast("long").alias("covered"))
    return one.withColumn("coverage_pct", F.try_divide(F.col("covered").cast("double"),
                                                       F.col("titles").cast("double")) * F.lit(100.0))


def unmatched_terms(raw: DataFrame, lexicon: DataFrame, k: int = 50, min_length: int = 3) -> DataFrame:
    """The ``k`` words in most distinct titles that the lexicon lacks."""
    lex = lexicon.select(F.col("token").alias("word"))
    words = _title_words(raw).filter(F.length("word") >= min_length).join(lex, "word", "left_anti")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    top = counts.orderBy(F.desc("titles"), F.asc("word")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("titles"), F.asc("word"))).cast("int").alias("rank"),
                      "word", "titles")


def sector_sentiment_trend(raw: DataFrame, lexicon: DataFrame, rollup: DataFrame) -> DataFrame:
    """Weekly news sentiment per broad sector next to that sector's funding.

    Landed headlines are scored, tagged with their broad sector and counted per
    UTC landing week (weeks start on Monday); each row carries the sector's funding
    roll-up (NULL for sectors without funding, such as Other under the default
    choice).  The roll-up has one row per chosen sector, so it is broadcast.
    """
    day = utc_date(parse_iso_instant(F.col("ingested_at")))
    rows = scored_rows(raw, lexicon, F.date_trunc("week", day.cast("timestamp")).cast("date").alias("week"),
                       broad_sector(F.col("title"), F.col("description")).alias("sector"))
    weekly = rows.filter(F.col("week").isNotNull()).groupBy("week", "sector").agg(
        *_index_aggs(), F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"))
    funding = rollup.select("sector", "total_funding", "startup_count")
    joined = weekly.join(funding, "sector", "left")
    return joined.select("week", "sector", "headlines", "mean_score",
                         net_index(F.col("positive"), F.col("negative"), F.col("headlines")).alias("isi"),
                         "total_funding", "startup_count")
