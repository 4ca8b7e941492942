"""End-to-end jobs that land, enrich and publish tables.

Each job writes under the session's output root (see :mod:`venturelens.session`) in a
folder of its own per input folder, replacing its previous output, and returns the
rows it wrote, read back from storage.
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
from venturelens.operators import reports as rep
from venturelens.operators.common import distinct_rows
from venturelens.session import run_folder
from venturelens.sources.payloads import decode_headline_files, headline_file_rows
from venturelens.sources.sinks import (merge_by_key, overwrite_parquet, overwrite_parquet_counted,
                                      replace_partitions)
from venturelens.sources.tables import read_table

HEADLINE_JSON_SCHEMA = ("pos INT, title STRING, description STRING, sector STRING, published_at STRING, "
                        "ingested_at STRING, source STRING, url STRING, batch_id BIGINT")


def write_headline_batches(headlines: DataFrame, path: str, whole: bool = False) -> None:
    """Write one JSON-lines file per run under ``batch_id=<run>``; a run written again is replaced.

    Other runs at ``path`` stay, unless ``whole`` says that these are all there are.
    """
    replace_partitions(headlines, path, ["batch_id"], fmt="json", whole=whole)


def read_headline_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read runs written by :func:`write_headline_batches` with their explicit schema."""
    df = spark.read.schema(HEADLINE_JSON_SCHEMA).json(path)
    return df.select(*ing.HEADLINE_COLUMNS)


def run_ingest(spark: SparkSession, payloads: DataFrame, folder: str) -> DataFrame:
    """Ingest landed responses: set aside bad bodies, land runs, write the run report.

    Returns the landed headlines read back.
    """
    overwrite_parquet(ing.rejected_responses(payloads), f"{folder}/rejected")
    write_headline_batches(ing.ingest_headlines(payloads), f"{folder}/headlines", whole=True)
    landed = read_headline_batches(spark, f"{folder}/headlines")
    overwrite_parquet(ing.ingest_report(payloads, landed), f"{folder}/report")
    return landed


def ingest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job over the landed responses of a data folder."""
    return run_ingest(spark, read_table(spark, data_dir, "news_payloads"),
                      run_folder(spark, "ingest_headlines", data_dir))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles fetched and headlines kept per landed run."""
    return ing.ingest_report(read_table(spark, data_dir, "news_payloads"))


def latest_articles(spark: SparkSession, data_dir: str, terms: Sequence[str] = ing.SEARCH_TERMS,
                    n: int = ing.MOST_ARTICLES) -> DataFrame:
    """The ``n`` newest articles per run that hold all ``terms``, as the search request returned them."""
    return ing.latest_articles(read_table(spark, data_dir, "news_payloads"), terms, n)


def payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed response audit per collector."""
    return ing.payload_quality(read_table(spark, data_dir, "news_payloads"))


def headline_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed headline file audit per collector."""
    return ing.headline_file_audit(read_table(spark, data_dir, "headline_files"))


def read_headline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed headline files; unparseable files are set aside by name."""
    folder = run_folder(spark, "read_headline_files", data_dir)
    decoded = decode_headline_files(read_table(spark, data_dir, "headline_files"))
    overwrite_parquet(decoded.filter(~F.col("parseable")).select("file_name", "landed_at"),
                      f"{folder}/unparseable")
    return overwrite_parquet(headline_file_rows(decoded), f"{folder}/records")


def score_headlines(spark: SparkSession, data_dir: str, run_time: datetime = en.DEFAULT_RUN_TIME) -> DataFrame:
    """Whole enrich job: score every record of every parseable landed file.

    Writes the five-column scored table (replaced on every run) and returns the
    scored rows with their file and position.
    """
    folder = run_folder(spark, "score_headlines", data_dir)
    decoded = decode_headline_files(read_table(spark, data_dir, "headline_files"))
    overwrite_parquet(decoded.filter(~F.col("parseable")).select("file_name", "landed_at"),
                      f"{folder}/unparseable")
    rows = headline_file_rows(decoded).select("file_name", "pos", "title")
    scored = overwrite_parquet(en.enrich(rows, read_table(spark, data_dir, "lexicon"), run_time),
                               f"{folder}/scored_rows")
    written = overwrite_parquet_counted(scored.select(*en.SCORED_COLUMNS), f"{folder}/news_sentiment")
    _write_run_report(spark, f"{folder}/report", rows_scored=written)
    return scored.select("file_name", "pos", *en.SCORED_COLUMNS)


def _write_run_report(spark: SparkSession, path: str, **figures: int) -> None:
    """Store a job's figures (for example rows scored) as a one-row table."""
    names = list(figures)
    spark.createDataFrame([tuple(int(figures[n]) for n in names)], ", ".join(f"{n} BIGINT" for n in names)) \
        .write.mode("overwrite").parquet(path)


def news_cycle(spark: SparkSession, data_dir: str, run_time: datetime = en.DEFAULT_RUN_TIME) -> DataFrame:
    """The three-hour cycle: ingest landed responses, then score everything kept.

    Lands the run's raw headlines, replaces the scored table, and returns the scored
    rows with their run and position.
    """
    folder = run_folder(spark, "news_cycle", data_dir)
    landed = run_ingest(spark, read_table(spark, data_dir, "news_payloads"), f"{folder}/ingest")
    scored = overwrite_parquet(
        en.enrich(landed.select("batch_id", "pos", "title"), read_table(spark, data_dir, "lexicon"), run_time),
        f"{folder}/scored_rows")
    written = overwrite_parquet_counted(scored.select(*en.SCORED_COLUMNS), f"{folder}/news_sentiment")
    _write_run_report(spark, f"{folder}/report", rows_scored=written)
    return scored.select("batch_id", "pos", *en.SCORED_COLUMNS)


def upsert_scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scored runs into a table keyed by run; a re-landed run replaces its rows."""
    folder = run_folder(spark, "upsert_scored_batches", data_dir)
    return merge_scored_runs(spark, read_table(spark, data_dir, "raw_headlines"),
                             read_table(spark, data_dir, "lexicon"), f"{folder}/scored")


def merge_scored_runs(spark: SparkSession, raw: DataFrame, lexicon: DataFrame, path: str,
                      buckets: int = 64) -> DataFrame:
    """Score the distinct rows of ``raw`` and merge them into the table at ``path`` by run.

    See :func:`venturelens.sources.sinks.merge_by_key`: every run in ``raw`` replaces
    all earlier rows of that run, and merging the same runs again changes nothing.
    """
    rows = distinct_rows(raw.select("batch_id", "pos", "title"))
    scored = en.enrich(rows, lexicon, run_time=None).select("batch_id", "pos", *en.SCORED_COLUMNS)
    merged = merge_by_key(scored, path, "batch_id", buckets)
    return merged.select("batch_id", "pos", *en.SCORED_COLUMNS)


def load_funding_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type raw funding export lines; rejects are written per line and column."""
    folder = run_folder(spark, "load_funding_csv", data_dir)
    raw = read_table(spark, data_dir, "funding_raw")
    overwrite_parquet(fcsv.funding_csv_rejects(raw), f"{folder}/rejects")
    return overwrite_parquet(fcsv.load_funding_csv(raw), f"{folder}/startup_funding")


def consolidate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per company of the funding export; lines without a permalink are set aside."""
    folder = run_folder(spark, "consolidate_companies", data_dir)
    raw = read_table(spark, data_dir, "funding_raw")
    overwrite_parquet(raw.filter(fcsv.company_key().isNull()), f"{folder}/without_permalink")
    return overwrite_parquet(fcsv.consolidate_companies(raw), f"{folder}/companies")


PUBLISHED_REPORTS = ("funding_by_sector_country", "sentiment_distribution", "sector_trends",
                     "stage_counts", "headline_total")


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five report tables the dashboard reads, replacing them on every run.

    Returns one row per table with the rows read back from storage.
    """
    folder = run_folder(spark, "publish_reports", data_dir)
    funding = read_table(spark, data_dir, "startup_funding")
    scored = read_table(spark, data_dir, "news_sentiment")
    tables = {
        "funding_by_sector_country": fund.funding_by_sector_country(funding),
        "sentiment_distribution": rep.sentiment_distribution(scored),
        "sector_trends": fund.sector_trends(funding),
        "stage_counts": fund.stage_counts(funding),
        "headline_total": rep.headline_total(scored),
    }
    counts = None
    for name in PUBLISHED_REPORTS:
        back = overwrite_parquet(tables[name], f"{folder}/{name}")
        row = back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts
