"""Corpus jobs over a folder of tables, one per operator, with production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm.exact_dedup import exact_duplicates
from venturelens.llm.html import extract_text
from venturelens.llm.infilling import infill_documents, restore_documents
from venturelens.llm.labels import held_out
from venturelens.llm.mixing import mix_sources
from venturelens.llm.pieces import decode_segmentations, sample_segmentations
from venturelens.llm.pseudonyms import pseudonymise
from venturelens.llm.quality import fit_quality, score_quality
from venturelens.llm.sharding import kd_shards
from venturelens.llm.simhash import near_duplicates
from venturelens.llm.syncmers import compare_edited
from venturelens.llm.token_files import read_documents, write_token_files
from venturelens.llm.toxicity import fit_toxicity, score_toxicity
from venturelens.session import run_folder
from venturelens.sources.tables import read_table


# Documents at or above this probability are toxic.
TOXIC_SCORE = 0.7

# What exact_duplicate_groups returns, in SQL.
EXACT_DUPLICATE_GROUPS_SQL = """
WITH normal AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY body)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("bucket")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), total_share=1.5, max_passes=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of near-equal bytes."""
    shards = kd_shards(read_table(spark, data_dir, "documents"), dims=("source", "lang", "n_chars"), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=3)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, and whether that rejects it."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                         F.size("passages").alias("passages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good training text."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages", "focus")


def piece_model() -> str:
    """SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids of one sampled segmentation, and a hash of the text they decode to."""
    encoded = sample_segmentations(read_table(spark, data_dir, "documents"), piece_model())
    return decode_segmentations(encoded, piece_model()).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy and of the next document."""
    return compare_edited(read_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms.

    The key comes from the setting spark.venturelens.pseudonymSecret, which Spark blanks out in
    its logs.  Without it a random key is drawn, so values are linked within this result only.
    """
    key = spark.conf.get("spark.venturelens.pseudonymSecret", None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, data_dir, "documents"), key)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-middle training, and what restoring it gives."""
    done = restore_documents(infill_documents(read_table(spark, data_dir, "documents")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


# Id that ends every document in the token files.
END_ID = 2


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to shard files, and say where they stand there."""
    path = run_folder(spark, "token_files", data_dir) + "/shards"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(read_table(spark, data_dir, "documents"), path, file.read(), END_ID)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
