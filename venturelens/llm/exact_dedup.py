"""Exact duplicates through an extendible-hash index on shared files.

Texts are indexed under a 64-bit hash of their normalised bytes.  A directory maps the
leading hash bits to buckets: it starts with one bucket and doubles whenever a bucket
holds more hashes than it may and still shares its depth with the directory (Fagin,
Nievergelt, Pippenger and Strong, TODS 1979).  It sends every text to its bucket, where
texts of equal hash form a chain and copies are found by comparing bytes.  The buckets lie
in the shared checkpoint folder in order of their hashes, and every row finds its group
there through the directory again.

Copies merge before they are shuffled, so a text that fills a third of the corpus arrives
in its bucket as one partial row per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.llm.text import ascii_lower
from venturelens.session import cut_lineage

# Entries an index bucket may hold before it is split.
BUCKET_ENTRIES = 1_000_000
# Bits by which the entry counts are finer than the expected directory, and the widest
# directory kept by the driver (4 million buckets).
SPARE_BITS, MAX_BITS = 4, 22


def _hash(body: Column) -> Column:
    return F.xxhash64(body)


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def bucket_directory(cells: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """Buckets as ``(first_cell, depth)`` for entry counts per ``bits``-bit hash prefix.

    Splits start from one bucket of depth 0; a bucket over ``capacity`` splits on its
    next bit until it fits or has a single cell left, whose entries then form chains.
    """
    done, open_ = [], [(0, 0, sorted(cells.items()))]
    while open_:
        first, depth, held = open_.pop()
        if depth == bits or sum(n for _, n in held) <= capacity:
            done.append((first, depth))
            continue
        middle = first + (1 << (bits - depth - 1))
        open_ += [(first, depth + 1, [c for c in held if c[0] < middle]),
                  (middle, depth + 1, [c for c in held if c[0] >= middle])]
    return sorted(done)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, bucket``.

    Texts are equal when identical after lower-casing A to Z; NULL counts as empty, so
    NULL and empty texts form one group.  Of equal texts the row with the largest id
    stays.  A repeated row (same id and text) counts towards ``group_size`` and gets
    the same answer as its twin.  No rows give no rows; other columns are ignored.
    """
    body = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("doc_id"), body.alias("body")).withColumn("key", _hash(F.col("body")))
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    rows = cut_lineage(texts.select("doc_id", "key", digest))
    keys = rows.select("key").distinct()
    bits = min(MAX_BITS, max(0, (rows.count() // capacity).bit_length()) + SPARE_BITS)
    cells = {r[0]: r[1] for r in keys.groupBy(_prefix(F.col("key"), bits).alias("cell"))
             .agg(F.count(F.lit(1))).toLocalIterator()}
    directory = bucket_directory(cells, bits, capacity)
    # One slot per cell: the directory of at most 2 ** MAX_BITS numbers is all that is broadcast.
    slots = F.broadcast(docs.sparkSession.createDataFrame(
        [(first, 1 << (bits - depth)) for first, depth in directory], "bucket long, width long")
        .select(F.explode(F.sequence("bucket", F.col("bucket") + F.col("width") - 1)).alias("cell"), "bucket"))

    def find_bucket(held: DataFrame) -> DataFrame:
        return held.withColumn("cell", _prefix(F.col("key"), bits)).join(slots, "cell").drop("cell")

    chains = find_bucket(texts).groupBy("bucket", "key", "body") \
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")) \
        .select("bucket", "key", digest, "keep_id", "group_size")
    index = cut_lineage(chains.repartitionByRange("bucket", "key"))
    return find_bucket(rows).join(index, ["bucket", "key", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "bucket")
