"""Exact per-group order statistics that stay parallel when one group is huge.

The q-quantile of a group of n values is taken as the smallest value whose
cumulative count reaches q * n.  Sorting each group in one task would put a hot
group (a publisher with a third of all rows) on one executor, so selection runs in
two passes:

1. Values are counted per (group, bin) with a fixed bin width.  This is a plain
   aggregate, combined map-side; only these counts are ordered per group, and their
   number is bounded by the value range divided by the bin width, not by the rows.
2. The bin holding the target rank is found from cumulative bin counts, and only
   the rows of that bin are ordered to pick the exact value.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_group_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                          names: Sequence[str], bin_width: float) -> DataFrame:
    """One row per group with the group's row count ``rows`` and one column per quantile."""
    fracs = [Fraction(p).limit_denominator(10_000) for p in probs]
    rows = df.select(group, value).filter(F.col(value).isNotNull()) \
        .withColumn("_bin", F.floor(F.col(value) / F.lit(bin_width)))
    counts = rows.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(upto)) \
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(group)))
    targets = None
    for idx, f in enumerate(fracs):
        need = F.ceil(F.col("_total") * F.lit(f.numerator) / F.lit(f.denominator))
        hit = cum.filter((F.col("_cum") >= need) & (F.col("_cum") - F.col("_n") < need)).select(
            group, "_bin", "_total", F.lit(idx).alias("_q"), (need - (F.col("_cum") - F.col("_n"))).alias("_rank"))
        targets = hit if targets is None else targets.unionByName(hit)
    picked = rows.join(targets, [group, "_bin"])
    order = Window.partitionBy(group, "_q").orderBy(value)
    chosen = picked.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == F.col("_rank"))
    wide = chosen.groupBy(group).agg(
        F.max("_total").alias("rows"),
        *[F.max(F.when(F.col("_q") == i, F.col(value))).alias(n) for i, n in enumerate(names)])
    return wide
