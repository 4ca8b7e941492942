"""Jobs over human sentiment ratings of headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venturelens.operators import ratings as rt
from venturelens.sources.tables import read_table


def rating_majority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label and support per rated headline URL."""
    return rt.rating_majority_labels(read_table(spark, data_dir, "headline_ratings"))


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rater agrees with the majority."""
    return rt.rater_agreement(read_table(spark, data_dir, "headline_ratings"))


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon labels against human majority labels, the mark a learned model must beat."""
    return rt.lexicon_accuracy(read_table(spark, data_dir, "raw_headlines"),
                               read_table(spark, data_dir, "headline_ratings"),
                               read_table(spark, data_dir, "lexicon"))
