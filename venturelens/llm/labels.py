"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.session import cut_lineage


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Stored rows ``text, label, fold`` of at most ``most`` labelled documents.

    Rows are chosen by a hash of their id, so reruns agree.  Held-out documents and NULL
    labels or texts never take part.  ``fold`` is 0, 1 or 2 and splits the sample evenly.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label"))
              .filter(F.col("label").isNotNull() & ~held_out(F.col("_id")))
              .withColumn("_order", F.xxhash64("_id")).orderBy("_order", "_id", "label").limit(most))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
    return cut_lineage(texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
                       .select("text", "label", F.pmod(F.shiftright("_order", 7), F.lit(3)).cast("int").alias("fold")))


def logistic_fit(x, y, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a one-feature logistic regression, by damped Newton steps."""
    import numpy as np

    features = np.column_stack([np.ones(len(x)), np.asarray(x, dtype=float)])
    target, w, ridge = np.asarray(y, dtype=float), np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (target - p) - ridge @ w
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, gradient)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])
