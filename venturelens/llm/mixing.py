"""Mixing sources to target weights with hash-threshold histograms.

Each source has a budget of words.  A document's place in its source is a hash of its
id, and a source takes every document whose hash lies below a threshold.  To find the
threshold without sorting, words are summed per source and hash bucket, running sums
find the bucket in which the budget runs out, and only that bucket is histogrammed
again at a finer scale.  Budgets above a source's size take whole passes first.
Thresholds are nested: a larger budget takes everything that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venturelens.llm.text import word_count
from venturelens.llm.thresholds import hash_place, small_side, weighted_cuts
from venturelens.session import cut_lineage

# Refinement ends once every boundary bucket holds less than this share of its source.
TOLERANCE = 0.0005


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float,
                   max_passes: float) -> DataFrame:
    """Word budget per source from columns ``source, source_size``.

    Sources in code-point order (NULL last) take the ``weights`` in turn.  Together they
    get ``total_share`` of all words; no source gets more than ``max_passes`` times its
    size, and what it can't take goes to the others by weight.  With sources ordered by
    the share at which they fill up, that is one running sum rather than repeated rounds.
    """
    if total_share > max_passes:
        raise ValueError("the sources cannot hold that many words")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    level = (F.lit(float(total_share)) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
        / F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The first source that doesn't fill up fixes the level for itself and all after it.
    leveled = ranked.withColumn("level", level).withColumn("at", F.row_number().over(fill)).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("at", "level"))).over(everything)["level"])
    return leveled.select("source", "source_size",
                          F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def _place(seed: int, doc_id: Column) -> Column:
    return hash_place(F.lit(seed), doc_id)


def _passes(max_passes: int) -> Column:
    return F.least(F.col("_whole") + (F.col("_place") < F.col("_cut")).cast("long"), F.lit(max_passes).cast("long"))


def mix_plan(rows: DataFrame, weights: Sequence[float], total_share: float, max_passes: int) -> DataFrame:
    """Per source its size, target, whole passes and hash threshold, from ``source, size, place``."""
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = cut_lineage(source_targets(per_source, weights, total_share, max_passes).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0))))
    cuts = weighted_cuts(
        rows.select(F.col("source").alias("grp"), "place", F.col("size").alias("weight")),
        budgets.select(F.col("source").alias("grp"), F.col("source_size").alias("total"),
                       (F.col("target") - F.col("whole") * F.col("source_size")).alias("need")), TOLERANCE)
    return cut_lineage(budgets.join(cuts, F.col("source").eqNullSafe(F.col("grp"))).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("whole").alias("_whole"), F.col("cut").alias("_cut")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                max_passes: int = 2, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, passes, taken``.

    ``passes`` says how often the mix repeats the document and ``taken`` how many words
    that makes.  NULL and empty texts have size 0 and follow their hash like the others.
    Documents are placed by id, so repeated rows are taken together and reruns agree.
    Sources without words have target 0.  No rows give no rows.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size"),
                                   _place(seed, F.col(id_col)).alias("place")))
    plan = mix_plan(rows, weights, total_share, max_passes)
    return rows.withColumnRenamed("place", "_place") \
        .join(small_side(plan), F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("passes", _passes(max_passes)) \
        .select("doc_id", "source", "size", F.col("_source_size").alias("source_size"),
                F.col("_target").alias("target"), "passes", (F.col("size") * F.col("passes")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                    max_passes: int = 2, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", seed: int = 17) -> DataFrame:
    """The mix itself: every document, all columns as they are, as often as it is taken.

    Only narrow rows are stored and shuffled; texts are filtered where they are read.
    """
    rows = cut_lineage(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                                   _place(seed, F.col(id_col)).alias("place")))
    plan = mix_plan(rows, weights, total_share, max_passes)
    # The documents travel as one struct, so none of their columns clashes with the plan's.
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")) \
        .withColumn("_place", _place(seed, F.col("_doc")[id_col])) \
        .join(small_side(plan), F.col("_doc")[source_col].eqNullSafe(F.col("_source"))) \
        .withColumn("_pass", F.explode(F.array_repeat(F.lit(0), _passes(max_passes).cast("int")))) \
        .select("_doc.*")
