"""From raw documents to sampled token pieces: the corpus pipeline, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on; the last
one returns their segmentations.  Every stage's result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venturelens.llm import stages
from venturelens.session import cut_lineage
from venturelens.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact dedup", stages.drop_exact_copies),
    ("SimHash near-dedup", stages.drop_near_copies),
    ("mixing sources", stages.mix),
    ("SentencePiece sampling", stages.segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
