"""Weighted cuts along a key, found with histograms instead of a sort.

Rows of a group lie on a 60-bit scale and carry a weight.  To find the point below
which a wanted weight lies, weights are summed per bucket of leading bits, running sums
find the bucket in which the wanted weight is reached, and only the rows of that bucket
are histogrammed again on their next bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venturelens.session import cut_lineage

SCALE_BITS, STEP_BITS = 60, 12
# Group tables up to this many rows are sent to every task; larger ones are shuffled.
BROADCAST_GROUPS = 100_000


def hash_place(*cols: Column, bits: int = SCALE_BITS) -> Column:
    """Evenly spread, repeatable position on a scale of ``bits`` bits."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - bits)


def small_side(df: DataFrame) -> DataFrame:
    """Hint a stored group table for broadcast when it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_GROUPS else df


def weighted_cuts(rows: DataFrame, needs: DataFrame, tolerance: float) -> DataFrame:
    """``grp, cut``: rows of the group with ``place < cut`` weigh as near ``need`` as can be.

    ``rows`` has ``grp, place, weight`` and is read once per refinement; ``needs`` has one
    row per group with ``grp, need, total``.  Refinement ends when every boundary bucket
    weighs at most ``tolerance`` of its group's ``total``, or all bits are used.  A NULL
    group is a group; groups without rows get the end of the scale.
    """
    edges = cut_lineage(needs.select("grp", "need", "total", F.lit(0).cast("long").alias("low"),
                                     F.lit(0).cast("long").alias("inside")))
    for left in range(SCALE_BITS - STEP_BITS, -1, -STEP_BITS):
        known = small_side(edges.select(F.col("grp").alias("_grp"), "low"))
        held = rows.join(known, F.col("grp").eqNullSafe(F.col("_grp")))
        if left < SCALE_BITS - STEP_BITS:
            held = held.filter(F.shiftright("place", left + STEP_BITS) == F.col("low"))
        running = held.groupBy("_grp", F.shiftright("place", left).alias("bucket")) \
            .agg(F.sum("weight").alias("inside")) \
            .withColumn("upto", F.sum("inside").over(Window.partitionBy("_grp").orderBy("bucket")))
        # The boundary is the first bucket that no longer fits whole into what is wanted.
        edges = cut_lineage(
            edges.drop("inside").join(running, F.col("grp").eqNullSafe(F.col("_grp")), "left")
            .groupBy("grp", "need", "total", "low")
            .agg(F.min(F.when(F.col("upto") > F.col("need"), F.struct("bucket", "inside"))).alias("edge"),
                 F.max(F.when(F.col("upto") <= F.col("need"), F.col("upto"))).alias("below"))
            .select("grp", (F.col("need") - F.coalesce("below", F.lit(0))).alias("need"), "total",
                    F.coalesce("edge.bucket", F.shiftleft("low", STEP_BITS) + (1 << STEP_BITS)).alias("low"),
                    F.coalesce("edge.inside", F.lit(0)).alias("inside")))
        if not edges.filter(F.col("inside") > F.col("total") * tolerance).limit(1).count():
            break
    # The last boundary bucket goes below the cut when that comes closer to what is wanted.
    upper = F.col("low") + F.when(2 * F.col("need") > F.col("inside"), 1).otherwise(0)
    return edges.select("grp", F.shiftleft(upper, left).alias("cut"))
