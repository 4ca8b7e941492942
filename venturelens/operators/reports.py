"""Reports over the scored headline table, and the market view that joins it to funding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venturelens.functions.sectors import broad_sector_of
from venturelens.operators import funding as fund
from venturelens.operators.common import index_label, net_index
from venturelens.operators.scoring import sentiment_label

LABELS = ("positive", "neutral", "negative")


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Headlines and their mean score per stored label (mean rounded to 4 decimals)."""
    return scored.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("headline_count"),
        F.round(F.avg(F.col("sentiment_score").cast("double")), 4).alias("avg_score"))


def headline_total(scored: DataFrame) -> DataFrame:
    """One row: every row of the scored table, 0 when empty."""
    return scored.agg(F.count(F.lit(1)).alias("total"))


def label_counts(scored: DataFrame, label_col: str = "sentiment_label") -> DataFrame:
    """One row: positive, negative and all rows."""
    lab = F.col(label_col)
    return scored.agg(F.count_if(lab == "positive").alias("positive"),
                      F.count_if(lab == "negative").alias("negative"),
                      F.count(F.lit(1)).alias("headlines"))


def sentiment_index(scored: DataFrame) -> DataFrame:
    """Investor Sentiment Index over all rows: (positive - negative) / all x 100.

    Rounded to 2 decimals with ties to even before the +/-5 label test; 0.0 and
    Neutral for an empty table.  Score sizes play no part.
    """
    counts = label_counts(scored)
    isi = F.coalesce(net_index(F.col("positive"), F.col("negative"), F.col("headlines")), F.lit(0.0))
    return counts.select(isi.alias("isi")).withColumn("isi_label", index_label(F.col("isi")))


def sentiment_share(distribution: DataFrame) -> DataFrame:
    """Each label's share of all headlines, in percent (at most a few label rows)."""
    total = F.sum("headline_count").over(Window.partitionBy())
    return distribution.select("sentiment_label", "headline_count",
                               (F.col("headline_count") / total * F.lit(100.0)).alias("share_pct"))


def sentiment_cards(distribution: DataFrame) -> DataFrame:
    """Count and mean score of positive, neutral and negative in three fixed slots."""
    aggs = []
    for label in LABELS:
        hit = F.col("sentiment_label") == label
        aggs.append(F.max(F.when(hit, F.col("headline_count"))).cast("long").alias(f"{label}_count"))
        aggs.append(F.max(F.when(hit, F.col("avg_score"))).cast("double").alias(f"{label}_avg"))
    return distribution.agg(*aggs)


def label_consistency(scored: DataFrame) -> DataFrame:
    """Stored label against the label the stored score implies, with row counts."""
    expected = sentiment_label(F.col("sentiment_score"))
    return scored.groupBy("sentiment_label", expected.alias("expected_label")) \
        .agg(F.count(F.lit(1)).alias("headlines"))


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the score per stored fine sector, from mergeable sketches."""
    q = F.percentile_approx(F.col("sentiment_score").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return scored.groupBy("sector").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")) \
        .select("sector", "rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"))


def news_by_broad_sector(scored: DataFrame) -> DataFrame:
    """Headlines, mean score and index per broad sector of each scored title.

    The broad sector is recomputed from the title alone (NULL title: Other).  The
    result has at most eight rows, one per broad sector.
    """
    tagged = scored.select(broad_sector_of(F.col("title")).alias("sector"),
                           F.col("sentiment_score").cast("double").alias("score"), "sentiment_label")
    agg = tagged.groupBy("sector").agg(
        F.count(F.lit(1)).alias("headlines"), F.avg("score").alias("mean_score"),
        F.count_if(F.col("sentiment_label") == "positive").alias("_pos"),
        F.count_if(F.col("sentiment_label") == "negative").alias("_neg"))
    return agg.select("sector", "headlines", "mean_score",
                      net_index(F.col("_pos"), F.col("_neg"), F.col("headlines")).alias("isi"))


def sector_sentiment(rollup: DataFrame, scored: DataFrame) -> DataFrame:
    """Each chosen sector's funding roll-up with its news sentiment.

    The news side is aggregated to one row per broad sector before the join, so it
    is at most eight rows and always safe to broadcast.  Sectors without news keep
    their funding with headlines 0 and NULL sentiment.
    """
    news = F.broadcast(news_by_broad_sector(scored))
    joined = rollup.join(news, "sector", "left")
    return joined.select("sector", "startup_count", "total_funding", "avg_funding",
                         F.coalesce(F.col("headlines"), F.lit(0)).cast("long").alias("headlines"),
                         "mean_score", "isi")


def market_divergence(sentiment: DataFrame) -> DataFrame:
    """Rank sectors with news by mood and by money, and flag emerging ones.

    Ranks are 1 + the number of sectors strictly ahead; divergence is the sentiment
    rank minus the funding rank.  A sector is emerging when its mean score is above
    the median and its funding below the median.  The inputs are the few sector
    rows with news, so the windows over all rows are trivial.
    """
    rows = sentiment.filter(F.col("headlines") > 0)
    everything = Window.partitionBy()
    out = rows.select(
        "sector", "mean_score", "total_funding",
        F.rank().over(Window.orderBy(F.desc("mean_score"))).cast("int").alias("sentiment_rank"),
        F.rank().over(Window.orderBy(F.desc("total_funding"))).cast("int").alias("funding_rank"),
        F.median("mean_score").over(everything).alias("_median_score"),
        F.median("total_funding").over(everything).alias("_median_funding"))
    return out.select(
        "sector", "mean_score", "total_funding", "sentiment_rank", "funding_rank",
        (F.col("sentiment_rank") - F.col("funding_rank")).cast("int").alias("divergence"),
        ((F.col("mean_score") > F.col("_median_score"))
         & (F.col("total_funding") < F.col("_median_funding"))).alias("is_emerging"))


def market_snapshot(funding: DataFrame, scored: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """The whole report in one row.

    Each figure is a one-row aggregate; they are stacked with a union and folded
    into one row by a global aggregate, so no cartesian product is planned.
    """
    cells = fund.funding_by_sector_country(funding)
    rollup = fund.sector_rollup(cells, sectors)
    parts = [
        fund.funding_kpis(rollup),
        sentiment_index(scored),
        headline_total(scored).withColumnRenamed("total", "headlines"),
        rollup.agg(F.count(F.lit(1)).alias("sector_count")),
        fund.top_sector(rollup).select(F.col("sector").alias("top_sector")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    one = stacked.agg(
        F.max("total_startups").cast("long").alias("total_startups"),
        F.max("total_funding").alias("total_funding"),
        F.max("avg_deal_size").alias("avg_deal_size"),
        F.max("isi").alias("isi"), F.max("isi_label").alias("isi_label"),
        F.max("headlines").cast("long").alias("headlines"),
        F.max("sector_count").cast("long").alias("sector_count"),
        F.max("top_sector").alias("top_sector"))
    tone = (F.when(F.col("isi") > 0, F.lit("slightly positive"))
            .when(F.col("isi") < 0, F.lit("slightly negative")).otherwise(F.lit("neutral")))
    summary = F.when(
        F.col("sector_count") > 0,
        F.format_string(
            "%,d startups across %d sectors raised $%,.0f (average deal $%,.0f); %s leads. "
            "Across %,d headlines the sentiment index is %+.2f (%s), so the news tone is %s.",
            F.col("total_startups"), F.col("sector_count"), F.col("total_funding"),
            F.col("avg_deal_size"), F.col("top_sector"), F.col("headlines"), F.col("isi"),
            F.col("isi_label"), tone))
    return one.withColumn("tone", tone).withColumn("summary", summary)
