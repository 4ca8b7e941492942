"""Connected components of a graph held in a DataFrame.

The large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, SoCC 2014) rewires edges towards the smallest node seen so far until
every component is a star around its smallest node.  The number of rounds grows with
the logarithm of the component's size, also for long chains, so there is no cap on
rounds.  Each round is stored in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venturelens.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One rewiring step over edges ``(src, dst)`` with ``src > dst``.

    The large step links every larger neighbour of a node to the smallest node around
    it; the small step does so for the node itself and its smaller neighbours.
    """
    if large:
        around = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        around = edges
    low = around.groupBy(F.col("src").alias("_node")).agg(F.min("dst").alias("_min")) \
        .withColumn("_min", F.least("_node", "_min"))
    joined = around.join(low, F.col("src") == F.col("_node"))
    if large:
        moved = joined.filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_min").alias("dst"))
    else:
        moved = joined.select(F.col("dst").alias("src"), F.col("_min").alias("dst")) \
            .unionByName(low.select(F.col("_node").alias("src"), F.col("_min").alias("dst")))
    return moved.filter(F.col("src") != F.col("dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Edge count and an order-free digest: equal states mean that nothing moved."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label`` for every node that has an edge to another node.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type, in any direction;
    self-loops, repeats and rows with a NULL end are ignored.  The label is the
    smallest node reachable.
    """
    current = cut_lineage(edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before = _state(current)
    while before[0]:
        current = cut_lineage(_star(_star(current, large=True), large=False))
        after = _state(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())
