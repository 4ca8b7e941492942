"""Startup funding reports.

The report works on two levels.  ``funding_by_sector_country`` aggregates valid
funding records into sector-country *cells*; the sector and country views, KPIs and
rankings are second-level roll-ups of those cells.  Keeping both levels matters for
the numbers: a company counted in two cells counts twice in the roll-ups, and a
sector's average is the mean of its cells' rounded averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venturelens.operators.common import choose_sectors

STAGE_COLUMNS = ("seed", "round_a", "round_b", "round_c", "round_d")
STAGE_TOTALS = ("total_seed", "total_series_a", "total_series_b", "total_series_c", "total_series_d")
STAGE_COUNTS = ("seed_count", "series_a_count", "series_b_count", "series_c_count", "series_d_count")
STAGE_NAMES = ("Seed", "Series A", "Series B", "Series C", "Series D")


def valid_funding(funding: DataFrame) -> DataFrame:
    """Records usable by the sector-country report.

    A country that is neither NULL nor empty, a non-NULL sector, and positive funding.
    """
    return funding.filter(F.col("country_code").isNotNull() & (F.col("country_code") != "")
                          & F.col("sector").isNotNull() & (F.col("funding_total_usd") > 0))


def funding_by_sector_country(funding: DataFrame) -> DataFrame:
    """One cell per (sector, country_code) of valid records.

    startup_count counts distinct non-NULL names; avg_funding is rounded to 2
    decimals, halves away from zero; stage totals are NULL when every value is NULL.
    """
    aggs = [F.count_distinct("name").alias("startup_count"),
            F.sum("funding_total_usd").alias("total_funding"),
            F.round(F.avg("funding_total_usd"), 2).alias("avg_funding")]
    aggs += [F.sum(c).alias(t) for c, t in zip(STAGE_COLUMNS, STAGE_TOTALS)]
    return valid_funding(funding).groupBy("sector", "country_code").agg(*aggs)


def sector_trends(funding: DataFrame, start: int = 2000, end: int = 2015,
                  sectors: Sequence[str] | None = None) -> DataFrame:
    """Funding per founding year and chosen sector, years ``start``..``end`` inclusive.

    Excludes non-positive funding and, unless ``sectors`` are named, the exact value
    'Other'; no country condition.  Years without records have no row.
    """
    rows = choose_sectors(funding, sectors).filter(F.col("founded_year").between(start, end)
                                                   & (F.col("funding_total_usd") > 0))
    return rows.groupBy("founded_year", "sector").agg(F.sum("funding_total_usd").alias("total_funding"))


def stage_counts(funding: DataFrame) -> DataFrame:
    """One row: records with a positive amount at each stage, over the whole table."""
    return funding.agg(*[F.count_if(F.col(c) > 0).alias(n) for c, n in zip(STAGE_COLUMNS, STAGE_COUNTS)])


def sector_options(cells: DataFrame) -> DataFrame:
    """Distinct cell sectors a user can choose, without 'Other', numbered in code-point order.

    The numbering window spans all rows, but they are distinct sector names, a
    handful of rows after the aggregation.
    """
    distinct = cells.select("sector").filter(F.col("sector") != "Other").distinct()
    return distinct.withColumn("ordinal", F.row_number().over(Window.orderBy("sector")).cast("int"))


def sector_rollup(cells: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """Chosen cells rolled up per sector.

    Sums of startup_count and total_funding, and the unweighted mean of the cells'
    rounded averages.
    """
    return choose_sectors(cells, sectors).groupBy("sector").agg(
        F.sum("startup_count").cast("long").alias("startup_count"),
        F.sum("total_funding").alias("total_funding"),
        F.avg("avg_funding").alias("avg_funding"))


def country_rollup(cells: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """Chosen cells rolled up per country, with log10 of funding for map colouring."""
    rolled = choose_sectors(cells, sectors).groupBy("country_code").agg(
        F.sum("startup_count").cast("long").alias("startup_count"),
        F.sum("total_funding").alias("total_funding"))
    return rolled.withColumn(
        "log_funding",
        F.when(F.col("total_funding") > 0, F.log10("total_funding")).otherwise(F.lit(0.0)))


def funding_kpis(rollup: DataFrame) -> DataFrame:
    """One row: total startups, total funding and funding per startup (0 with none)."""
    totals = rollup.agg(F.coalesce(F.sum("startup_count"), F.lit(0)).cast("long").alias("total_startups"),
                        F.coalesce(F.sum("total_funding"), F.lit(0.0)).alias("total_funding"))
    deal = F.coalesce(F.try_divide(F.col("total_funding"), F.col("total_startups").cast("double")),
                      F.lit(0.0))
    return totals.withColumn("avg_deal_size", F.when(F.col("total_startups") == 0, F.lit(0.0)).otherwise(deal))


def top_sector(rollup: DataFrame) -> DataFrame:
    """The sector with the most funding; ties go to the first sector in code-point order."""
    return rollup.orderBy(F.desc("total_funding"), F.asc("sector")).limit(1) \
        .select("sector", "total_funding")


def sector_ranking(rollup: DataFrame) -> DataFrame:
    """Sectors from least to most funded; position 1 is the smallest."""
    w = Window.orderBy(F.asc("total_funding"), F.asc("sector"))
    return rollup.select(F.row_number().over(w).cast("int").alias("position"), "sector", "total_funding")


def stage_funnel(counts: DataFrame) -> DataFrame:
    """The one row of stage counts as five ordered rows, Seed through Series D."""
    entries = [F.struct(F.lit(i).cast("int").alias("stage_order"), F.lit(name).alias("stage"),
                        F.col(col).cast("long").alias("companies"))
               for i, (name, col) in enumerate(zip(STAGE_NAMES, STAGE_COUNTS), start=1)]
    return counts.select(F.inline(F.array(*entries)))


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Each stage as a percentage of Seed; NULL everywhere when Seed is 0.

    The funnel is five rows, so the window over all of them is trivial.
    """
    seed = F.max(F.when(F.col("stage_order") == 1, F.col("companies"))).over(Window.partitionBy())
    pct = F.try_divide(F.col("companies").cast("double"), seed.cast("double")) * F.lit(100.0)
    return funnel.withColumn("pct_of_seed", F.when(seed != 0, pct))


def sector_funding_growth(trends: DataFrame, start: int = 2000, end: int = 2015) -> DataFrame:
    """Year-over-year funding growth per sector, missing years filled as zero.

    Every sector of ``trends`` gets every year ``start``..``end``; growth is NULL for
    the first year and after a zero year.
    """
    years = trends.select("sector").distinct() \
        .withColumn("founded_year", F.explode(F.sequence(F.lit(start), F.lit(end))))
    filled = years.join(trends, ["sector", "founded_year"], "left") \
        .withColumn("total_funding", F.coalesce(F.col("total_funding"), F.lit(0.0)))
    prev = F.lag("total_funding").over(Window.partitionBy("sector").orderBy("founded_year"))
    out = filled.withColumn("prev_funding", prev)
    growth = F.when(F.col("prev_funding").isNotNull() & (F.col("prev_funding") != 0),
                    (F.col("total_funding") - F.col("prev_funding")) / F.col("prev_funding") * F.lit(100.0))
    return out.withColumn("growth_pct", growth).select(
        "sector", F.col("founded_year").cast("int").alias("founded_year"), "total_funding",
        "prev_funding", "growth_pct")


def founding_cohort_funnel(funding: DataFrame) -> DataFrame:
    """Stage counts per founding year, every record with a year counted."""
    aggs = [F.count(F.lit(1)).alias("companies")]
    aggs += [F.count_if(F.col(c) > 0).alias(n) for c, n in zip(STAGE_COLUMNS, STAGE_COUNTS)]
    return funding.filter(F.col("founded_year").isNotNull()).groupBy("founded_year").agg(*aggs)


def country_sector_share(cells: DataFrame) -> DataFrame:
    """Each cell's share of its country's funding, in percent.

    Country totals come from a grouped aggregate joined back on the country, which
    Spark plans as one shuffle of the (small) cell table.
    """
    totals = cells.groupBy("country_code").agg(F.sum("total_funding").alias("_country_total"))
    joined = cells.join(totals, cells["country_code"].eqNullSafe(totals["country_code"])) \
        .drop(totals["country_code"])
    return joined.select("country_code", "sector", "total_funding",
                         (F.col("total_funding") / F.col("_country_total") * F.lit(100.0)).alias("share_pct"))


def top_companies_by_sector(funding: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-funded names per sector among valid records.

    Funding is summed per (sector, name) first; the per-sector ranking then runs on
    those sums, and Spark keeps only the top ``k`` per sector on the map side before
    shuffling, so a crowded sector does not move all its names to one task.
    """
    per_name = valid_funding(funding).filter(F.col("name").isNotNull()) \
        .groupBy("sector", "name").agg(F.sum("funding_total_usd").alias("total_funding"))
    w = Window.partitionBy("sector").orderBy(F.desc("total_funding"), F.asc("name"))
    return per_name.withColumn("rank", F.row_number().over(w).cast("int")) \
        .filter(F.col("rank") <= k).select("sector", "rank", "name", "total_funding")


def funding_percentiles(funding: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of funding per sector.

    ``percentile_approx`` keeps a mergeable quantile sketch per sector, so a skewed
    sector is summarised on the map side; with the default accuracy the rank error
    is at most rows / accuracy.
    """
    pct = F.percentile_approx("funding_total_usd", [0.5, 0.9, 0.99], accuracy)
    return valid_funding(funding).groupBy("sector").agg(F.count(F.lit(1)).alias("rows"), pct.alias("_p")) \
        .select("sector", "rows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                F.col("_p")[2].alias("p99"))


QUALITY_RULES = ("null_name", "null_sector", "null_country", "empty_country", "null_funding",
                 "nonpositive_funding", "null_year", "year_out_of_range", "negative_stage",
                 "repeated_row", "valid_for_report")


def funding_quality_report(funding: DataFrame, first_year: int = 1900, last_year: int = 2024) -> DataFrame:
    """Rows failing each data rule, plus rows valid for the report; always eleven rows.

    All rule counts come from one scan; the repeated-row count needs a second,
    distinct aggregation over all columns.
    """
    col = F.col
    negative_stage = None
    for c in STAGE_COLUMNS:
        t = F.coalesce(col(c) < 0, F.lit(False))
        negative_stage = t if negative_stage is None else (negative_stage | t)
    counts = funding.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(col("name").isNull()).alias("null_name"),
        F.count_if(col("sector").isNull()).alias("null_sector"),
        F.count_if(col("country_code").isNull()).alias("null_country"),
        F.count_if(col("country_code") == "").alias("empty_country"),
        F.count_if(col("funding_total_usd").isNull()).alias("null_funding"),
        F.count_if(col("funding_total_usd") <= 0).alias("nonpositive_funding"),
        F.count_if(col("founded_year").isNull()).alias("null_year"),
        F.count_if((col("founded_year") < first_year) | (col("founded_year") > last_year)).alias("year_out_of_range"),
        F.count_if(negative_stage).alias("negative_stage"),
        F.count_if(col("country_code").isNotNull() & (col("country_code") != "") & col("sector").isNotNull()
                   & (col("funding_total_usd") > 0)).alias("valid_for_report"))
    distinct = funding.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    merged = counts.unionByName(distinct, allowMissingColumns=True) \
        .agg(*[F.max(c).alias(c) for c in counts.columns + ["_distinct"]])
    merged = merged.withColumn("repeated_row", F.col("_rows") - F.coalesce(F.col("_distinct"), F.lit(0)))
    entries = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in QUALITY_RULES]
    return merged.select(F.inline(F.array(*entries)))


def duplicate_funding_records(funding: DataFrame) -> DataFrame:
    """Names of valid records found in more than one sector-country cell.

    A name in several cells is counted once per cell by the roll-ups; this lists
    such names with their number of cells, valid rows and funding.
    """
    valid = valid_funding(funding).filter(F.col("name").isNotNull())
    per_cell = valid.groupBy("name", "sector", "country_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("funding_total_usd").alias("_funding"))
    per_name = per_cell.groupBy("name").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("_rows").cast("long").alias("rows"),
        F.sum("_funding").alias("total_funding"))
    return per_name.filter(F.col("cells") > 1)
