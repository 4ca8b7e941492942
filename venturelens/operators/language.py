"""Telling languages apart by their letters.

Search responses don't say in which language an article is.  A classifier learns from texts
of known language how often groups of three letters occur in each, which tells languages apart within a few
words (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.session import cut_lineage

# All groups of three letters of the lower-cased text, with a space at word borders.  The
# look-ahead finds overlapping groups in one pass, however long the text is.
LETTER_GROUPS = r"""
SELECT *, regexp_extract_all(concat(' ', regexp_replace(lower(coalesce(text, '')), r'[^\p{L}]+', ' '), ' '),
                             r'(?=(...))', 1) AS _groups
FROM __THIS__
"""
# Training texts that are learnt from at most, chosen by a hash of their id.
MOST_EXAMPLES = 2000


def language_examples(documents: DataFrame) -> DataFrame:
    """``doc_id, text, lang, is_test`` of documents of known language that hold a letter; every fifth is for tests."""
    known = documents.filter(F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}")))
    return known.select("doc_id", "text", "lang", (F.col("doc_id") % 5 == 0).alias("is_test"))


def train_language_model(examples: DataFrame, features: int = 1 << 16, most: int = MOST_EXAMPLES) -> PipelineModel:
    """Fit the classifier on the whole texts of at most ``most`` training examples.

    Letter groups are hashed into ``features`` slots.
    """
    train = cut_lineage(examples.filter(~F.col("is_test")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
                        .select("text", "lang").repartition(examples.sparkSession.sparkContext.defaultParallelism))
    index = StringIndexer(inputCol="lang", outputCol="_y", stringOrderType="alphabetAsc").fit(train)
    classify = NaiveBayes(featuresCol="_features", labelCol="_y", predictionCol="_pred", smoothing=0.1)
    fitted = Pipeline(stages=[SQLTransformer(statement=LETTER_GROUPS),
                              HashingTF(inputCol="_groups", outputCol="_features", numFeatures=features), classify]) \
        .fit(index.transform(train))
    return PipelineModel([*fitted.stages, IndexToString(inputCol="_pred", outputCol="_language", labels=index.labels)])


def with_language(rows: DataFrame, model: PipelineModel, text: Column, name: str = "language") -> DataFrame:
    """Add the language of a text to every row; equal texts get equal languages."""
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row")
    return model.transform(rows.select(row, text.alias("text"))).select("_row.*", F.col("_language").alias(name))
