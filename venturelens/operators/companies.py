"""Linking headlines to funded companies by name.

A headline mentions a company when the lower-cased name occurs in the lower-cased
title with no Unicode letter or digit directly before or after it.  Testing every
name against every title would be a cartesian product, so matching is a join on a
key that any true mention must share: every maximal letter-digit run of the name is
also a whole run of the title, and consecutive runs of the name are consecutive runs
of the title.  Names are keyed by their first two runs (or their only run), titles
by all their runs and pairs of adjacent runs; the join yields candidates and an
exact whole-word test confirms them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.functions.text import strip_outer, whole_word_pattern
from venturelens.operators.common import distinct_rows
from venturelens.operators.scoring import attach_scores

_RUN = r"[\p{L}\p{N}]+"
_NON_RUN = r"[\p{L}\p{N}]"
_SEP = "\u0001"
MIN_NAME_LENGTH = 4


def company_key_name(col: Column) -> Column:
    """The matching form of a company name: stripped and lower-cased."""
    return F.lower(strip_outer(col))


def _name_key(name: Column) -> Column:
    runs = F.regexp_extract_all(name, F.lit(_RUN), 0)
    return (F.when(F.size(runs) >= 2, F.concat(runs[0], F.lit(_SEP), runs[1]))
            .when(F.size(runs) == 1, runs[0])
            .otherwise(F.concat(F.lit(_SEP), F.substring(name, 1, 1))))


def _title_keys(title: Column) -> Column:
    runs = F.regexp_extract_all(title, F.lit(_RUN), 0)
    n = F.size(runs)
    pairs = F.when(n >= 2, F.zip_with(F.slice(runs, 1, n - 1), F.slice(runs, 2, n - 1),
                                      lambda a, b: F.concat(a, F.lit(_SEP), b))) \
        .otherwise(F.array().cast("array<string>"))
    # Names without any letter or digit are keyed by their first character.
    symbols = F.transform(
        F.filter(F.split(F.regexp_replace(title, _NON_RUN, ""), ""), lambda c: c != ""),
        lambda c: F.concat(F.lit(_SEP), c))
    return F.array_distinct(F.concat(runs, pairs, symbols))


def company_names(funding: DataFrame, min_length: int = MIN_NAME_LENGTH) -> DataFrame:
    """Distinct matching names of funded companies, at least ``min_length`` characters."""
    name = company_key_name(F.col("name"))
    return funding.select(name.alias("name")).filter(F.length("name") >= min_length).distinct()


def _mentions_with_titles(raw: DataFrame, funding: DataFrame) -> DataFrame:
    names = company_names(funding).withColumn("_key", _name_key(F.col("name")))
    rows = distinct_rows(raw.select("batch_id", "pos", "title")).filter(F.col("title").isNotNull())
    keyed = rows.select("batch_id", "pos", "title", F.lower("title").alias("_t")) \
        .withColumn("_key", F.explode(_title_keys(F.col("_t"))))
    candidates = keyed.join(names, "_key")
    confirmed = candidates.filter(F.regexp_like(F.col("_t"), whole_word_pattern(F.col("name"))))
    return confirmed.select("batch_id", "pos", "title", "name")


def company_mentions(raw: DataFrame, funding: DataFrame) -> DataFrame:
    """(batch_id, pos, name) for every distinct landed headline naming a funded company."""
    return _mentions_with_titles(raw, funding).select("batch_id", "pos", "name")


def known_funding(funding: DataFrame) -> DataFrame:
    """``name, total_funding``: the positive funding on record under each matching name."""
    return funding.filter(F.col("funding_total_usd") > 0) \
        .groupBy(company_key_name(F.col("name")).alias("name")) \
        .agg(F.sum("funding_total_usd").alias("total_funding"))


def company_news_sentiment(raw: DataFrame, funding: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per mentioned company: mentions, mean headline score and total positive funding.

    Each mention row carries its title and is scored in place, so no join back to
    the scored headlines is needed.
    """
    scored = attach_scores(_mentions_with_titles(raw, funding), lexicon)
    per_name = scored.groupBy("name").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"))
    joined = per_name.join(known_funding(funding), "name", "left")
    return joined.select("name", "mentions", "mean_score",
                         F.coalesce(F.col("total_funding"), F.lit(0.0)).alias("total_funding"))
