"""The market report from raw deliveries, published as a set of tables.

The tables of one run belong together: a reader that asks for them gets all from the same
run, also while the next run is writing or after it has failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venturelens.operators import funding as fund
from venturelens.operators import funding_csv as fcsv
from venturelens.operators import ingest as ing
from venturelens.operators.common import choose_sectors, net_index
from venturelens.operators.scoring import attach_scores
from venturelens.session import cut_lineage, run_folder
from venturelens.sources.calls import Calls
from venturelens.sources.tables import read_table

REPORT_TABLES = {
    "report": "sector STRING, startup_count BIGINT, total_funding DOUBLE, avg_funding DOUBLE, headlines BIGINT, "
              "mean_score DOUBLE, isi DOUBLE, is_emerging BOOLEAN",
    "funding_by_year": "founded_year INT, sector STRING, total_funding DOUBLE",
    "funding_by_country": "country_code STRING, startup_count BIGINT, total_funding DOUBLE, log_funding DOUBLE",
    "rejected_values": "line_no BIGINT, column STRING, value STRING",
    "rejected_responses": "batch_id BIGINT, collector STRING, requested_at TIMESTAMP, http_status INT, "
                          "body_state STRING, body STRING",
}


def news_by_sector(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Headlines, mean score and index per stored sector of landed headlines."""
    scored = attach_scores(headlines.select("batch_id", "pos", "title", "sector"), lexicon)
    counts = scored.groupBy("sector").agg(
        F.count(F.lit(1)).alias("headlines"), F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"),
        F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
        F.count_if(F.col("sentiment_label") == "negative").alias("negative"))
    return counts.select("sector", "headlines", "mean_score",
                         net_index(F.col("positive"), F.col("negative"), F.col("headlines")).alias("isi"))


def market_report(rollup: DataFrame, news: DataFrame) -> DataFrame:
    """Funding and news of every sector in ``rollup``; emerging ones have good news and little money.

    Both medians are taken over the sectors with news.  The inputs have a row per sector, so
    the window over all of them is trivial.
    """
    joined = rollup.join(news, "sector", "left")
    everything, covered = Window.partitionBy(), F.col("headlines").isNotNull()
    mood, money = (F.median(F.when(covered, F.col(c))).over(everything) for c in ("mean_score", "total_funding"))
    emerging = F.when(covered, (F.col("mean_score") > mood) & (F.col("total_funding") < money))
    return joined.withColumn("is_emerging", emerging).select(
        "sector", "startup_count", "total_funding", "avg_funding",
        F.coalesce("headlines", F.lit(0)).cast("long").alias("headlines"), "mean_score", "isi", "is_emerging")


def refresh_market_report(spark: SparkSession, data_dir: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """Rebuild the report for the chosen sectors from raw funding exports and landed responses.

    Also writes the sectors' funding per founding year and per country, and what did not
    parse.  Returns the report.
    """
    exports, payloads, lexicon = (read_table(spark, data_dir, t) for t in ("funding_raw", "news_payloads", "lexicon"))
    choose_sectors(spark.createDataFrame([], "sector STRING"), sectors)  # an empty choice fails before any work
    funding = cut_lineage(fcsv.load_funding_csv(exports))
    cells = fund.funding_by_sector_country(funding)
    tables = {
        "report": market_report(fund.sector_rollup(cells, sectors), news_by_sector(ing.ingest_headlines(payloads), lexicon)),
        "funding_by_year": fund.sector_trends(funding, sectors=sectors),
        "funding_by_country": fund.country_rollup(cells, sectors),
        "rejected_values": fcsv.funding_csv_rejects(exports),
        "rejected_responses": ing.rejected_responses(payloads),
    }
    calls = Calls(spark, run_folder(spark, "refresh_market_report", data_dir))
    for name, table in tables.items():
        calls.replace(table, name)
    calls.record()
    return calls.current("report", REPORT_TABLES["report"])


def published_market_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All tables of the last complete :func:`refresh_market_report`, by name."""
    calls = Calls(spark, run_folder(spark, "refresh_market_report", data_dir))
    return {name: calls.current(name, schema) for name, schema in REPORT_TABLES.items()}
