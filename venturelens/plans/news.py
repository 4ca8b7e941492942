"""Jobs over landed flat headline records (``raw_headlines``) and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.operators import companies as co
from venturelens.operators import deals
from venturelens.operators import funding as fund
from venturelens.operators import headlines as hl
from venturelens.operators import news_sentiment as ns
from venturelens.operators import similarity as sim
from venturelens.session import run_folder
from venturelens.sources.sinks import overwrite_parquet
from venturelens.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_headlines")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def broad_sector_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad sector of every landed headline by keyword substrings."""
    return hl.broad_sector_tags(_raw(spark, data_dir))


def word_boundary_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad sector of every landed headline by whole-word keywords."""
    return hl.broad_sector_tags(_raw(spark, data_dir), match="word")


def fine_sector_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine sector of every landed headline from its title."""
    return hl.fine_sector_tags(_raw(spark, data_dir))


def taxonomy_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad against fine sector counts."""
    return hl.taxonomy_crosswalk(_raw(spark, data_dir))


def sector_tag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored landing sector against today's broad rule."""
    return hl.sector_tag_drift(_raw(spark, data_dir))


def dedup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First headline per title within each run."""
    return hl.dedup_titles(_raw(spark, data_dir))


def dedup_titles_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest headline per title across runs, with its copies."""
    return hl.dedup_titles_global(_raw(spark, data_dir))


def parse_publication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication times parsed to UTC; invalid ones are also written to a quarantine table."""
    folder = run_folder(spark, "parse_publication_times", data_dir)
    parsed = overwrite_parquet(hl.parse_publication_times(_raw(spark, data_dir)), f"{folder}/parsed")
    overwrite_parquet(parsed.filter(F.col("status") == "invalid"), f"{folder}/quarantine")
    return parsed


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication-to-landing lag per publisher."""
    return hl.publication_lag(_raw(spark, data_dir))


def late_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and future-dated headlines, written apart from the main table."""
    folder = run_folder(spark, "late_headlines", data_dir)
    return overwrite_parquet(hl.late_headlines(_raw(spark, data_dir)), f"{folder}/set_aside")


def canonical_url_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per canonical article URL."""
    return hl.canonical_url_dedup(_raw(spark, data_dir))


def approx_distinct_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stories landed per day."""
    return hl.approx_distinct_stories(_raw(spark, data_dir))


def story_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing sessions per title separated by gaps over a day."""
    return hl.story_bursts(_raw(spark, data_dir))


def top_sources_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest publishers per landing day."""
    return hl.top_sources_daily(_raw(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose daily count jumps above their trailing mean."""
    return hl.trending_terms(_raw(spark, data_dir))


def headline_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score and label of every distinct title."""
    return ns.headline_sentiment_scores(_raw(spark, data_dir), _lexicon(spark, data_dir))


def batch_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment index per landed run."""
    return ns.batch_sentiment_index(_raw(spark, data_dir), _lexicon(spark, data_dir))


def rolling_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing sentiment index per landing day."""
    return ns.rolling_sentiment_index(_raw(spark, data_dir), _lexicon(spark, data_dir))


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment per publisher."""
    return ns.sentiment_by_source(_raw(spark, data_dir), _lexicon(spark, data_dir))


def daily_sector_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment per publication day and broad sector."""
    return ns.daily_sector_sentiment(_raw(spark, data_dir), _lexicon(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct titles the lexicon can score."""
    return ns.lexicon_coverage(_raw(spark, data_dir), _lexicon(spark, data_dir))


def unmatched_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent title words missing from the lexicon."""
    return ns.unmatched_terms(_raw(spark, data_dir), _lexicon(spark, data_dir))


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed headlines naming a funded company."""
    return co.company_mentions(_raw(spark, data_dir), read_table(spark, data_dir, "startup_funding"))


def company_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, mean sentiment and funding per company named in the news."""
    return co.company_news_sentiment(_raw(spark, data_dir), read_table(spark, data_dir, "startup_funding"),
                                     _lexicon(spark, data_dir))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different titles that are near copies by word-set similarity."""
    return sim.near_duplicate_titles(_raw(spark, data_dir))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles grouped into stories of connected near copies."""
    return sim.story_clusters(_raw(spark, data_dir))


def sector_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly news sentiment per broad sector beside the sector's funding."""
    rollup = fund.sector_rollup(fund.funding_by_sector_country(read_table(spark, data_dir, "startup_funding")))
    return ns.sector_sentiment_trend(_raw(spark, data_dir), _lexicon(spark, data_dir), rollup)


def reported_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding deals that headlines report, beside the funding on record for the company."""
    return deals.reported_deals(_raw(spark, data_dir), read_table(spark, data_dir, "startup_funding"))
