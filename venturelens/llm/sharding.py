"""K-d tree partitioning of a corpus into shards of near-equal size.

Documents are points in a space of metadata dimensions.  Starting from one node that
holds everything, each node is split at the weighted median of its widest dimension
(Bentley, CACM 1975) until its leaves hold the wanted number of bytes.  All nodes of a
level are split together, their medians found with distributed histograms, so a level
costs a few narrow aggregations however many nodes it has.  Documents that share the
median's value are divided by a hash of their id, which keeps leaves equal even when
one source or language holds most of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venturelens.llm.thresholds import SCALE_BITS, hash_place, small_side, weighted_cuts
from venturelens.session import cut_lineage

# Positions on a dimension take the upper bits of the scale, the id's hash the rest.
POSITION_BITS = 20
TIE_BITS = SCALE_BITS - POSITION_BITS
# A split may miss the weighted median by this share of its node.
TOLERANCE = 0.0002
# Rows numbered together when slots are dealt.
SLOT_RUN = 50_000


def _position(df: DataFrame, name: str) -> Column:
    """Place of a metadata value on its dimension: logarithmic for numbers, hashed for text."""
    top = (1 << POSITION_BITS) - 1
    if dict(df.dtypes)[name] == "string":
        return F.when(F.col(name).isNull(), 0).otherwise(hash_place(F.col(name), bits=POSITION_BITS))
    scaled = F.log2(F.greatest(F.col(name).cast("double"), F.lit(0.0)) + 1) / 64 * top
    return F.coalesce(F.least(scaled, F.lit(float(top))).cast("long"), F.lit(0).cast("long"))


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text (NULL: none) and one for its separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def kd_shards(docs: DataFrame, dims: Sequence[str], shards: int | None = None,
              target_bytes: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    Give either the number of ``shards`` or the ``target_bytes`` of one.  ``dims`` are the
    metadata columns to split on; a NULL value lies at the start of its dimension.
    ``slot`` numbers a shard's documents from 0 without gaps.  NULL and empty texts weigh
    one byte and have checksum 0; repeated rows lie next to each other.  No rows give no rows.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), byte_size(F.col(text_col)).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
        F.array(*[_position(docs, d) for d in dims]).alias("at"),
        hash_place(F.col(id_col), bits=TIE_BITS).alias("tie")))
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    # A node is named by the first shard it will become; ``leaves`` is how many it will become.
    placed = rows.withColumn("node", F.lit(0)).withColumn("leaves", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        placed = cut_lineage(_split(placed, len(dims)))
    return _number(placed.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), "tie"))


def _split(placed: DataFrame, dims: int) -> DataFrame:
    """Split every node that will become several shards at its widest dimension's median."""
    widths = [(F.max(F.col("at")[i]) - F.min(F.col("at")[i])).alias("width") for i in range(dims)]
    nodes = placed.filter("leaves > 1").groupBy("node", "leaves").agg(
        F.sum("size").alias("total"), F.array(*widths).alias("widths"))
    nodes = cut_lineage(nodes.select(
        "node", "total", F.floor(F.col("leaves") / 2).cast("int").alias("left"),
        (F.array_position("widths", F.array_max("widths")) - 1).cast("int").alias("dim"),
        (F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("need")))
    place = F.shiftleft(F.col("at")[F.col("dim")], TIE_BITS) + F.col("tie")
    on = placed.join(small_side(nodes.select("node", "left", "dim")), "node", "left")
    cuts = cut_lineage(weighted_cuts(
        on.filter("leaves > 1").select(F.col("node").alias("grp"), place.alias("place"), F.col("size").alias("weight")),
        nodes.select(F.col("node").alias("grp"), "need", "total"), TOLERANCE))
    right = F.coalesce(place >= F.col("cut"), F.lit(False))
    return on.join(small_side(cuts.withColumnRenamed("grp", "node")), "node", "left").select(
        "doc_id", "size", "text_crc32", "at", "tie",
        F.when(right, F.col("node") + F.col("left")).otherwise(F.col("node")).alias("node"),
        F.when(right, F.col("leaves") - F.col("left"))
        .otherwise(F.coalesce("left", "leaves")).cast("int").alias("leaves"))


def _number(placed: DataFrame) -> DataFrame:
    """Deal slots from 0 in each shard: runs of rows are numbered apart and then offset."""
    runs = max(1, placed.count() // SLOT_RUN)
    run = F.floor(F.col("tie") / (2.0 ** TIE_BITS) * runs)
    rows = placed.withColumn("run", run)
    counts = rows.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "run").orderBy("tie", "doc_id")) - 1
    return rows.withColumn("inside", inside).join(offsets, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside")).alias("slot"))
