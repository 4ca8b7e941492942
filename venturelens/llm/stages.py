"""Stages of the corpus pipeline: each takes documents and returns those that go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import toxicity
from venturelens.llm.exact_dedup import exact_duplicates
from venturelens.llm.mixing import mixed_documents
from venturelens.llm.pieces import sample_segmentations
from venturelens.llm.queries import TOXIC_SCORE, piece_model
from venturelens.llm.simhash import near_duplicates
from venturelens.llm.text import ascii_lower
from venturelens.session import cut_lineage
from venturelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier learnt from the folder's labels finds toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, TOXIC_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text that is the same but for the case of A to Z.

    Rows are dropped by id and text, so another text under the same id stays.  Of rows that
    repeat both, one stays.  NULL texts count as empty.
    """
    same = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    groups = exact_duplicates(docs)
    dropped = cut_lineage(groups.filter("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_same")))
    repeated = not docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty()
    kept = docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("_id")) & (same == F.col("_same")), "left_anti")
    return kept.dropDuplicates() if repeated else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates(docs, shingle=3, distance=3)
    dropped = cut_lineage(groups.filter("doc_id != component_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights."""
    return mixed_documents(docs, weights=(5, 2, 1), total_share=1.5, max_passes=2)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of one sampled segmentation per document."""
    return sample_segmentations(docs, piece_model())
