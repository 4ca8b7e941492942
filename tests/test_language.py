"""Languages learnt from documents; the short texts written out here are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from venturelens.operators import language as lang


def test_any_text_gets_one_of_the_languages(spark):
    texts = {"en": "the house and the garden with three trees", "de": "das Haus und der Garten mit drei Bäumen"}
    rows = [(i, texts[k], k) for i in range(1, 5) for k in texts]
    model = lang.train_language_model(lang.language_examples(spark.createDataFrame(
        rows + [(6, None, "fr"), (7, "12 !", "fr"), (8, "le chat", None)], "doc_id long, text string, lang string")))
    asked = ["The GARDEN", "der Garten", "The GARDEN", "", None, "漢字", "x" * 50_000]
    frame = spark.createDataFrame([(t, i) for i, t in enumerate(asked)], "text string, _groups int")
    got = {r["_groups"]: r["language"] for r in lang.with_language(frame, model, F.col("text")).collect()}
    assert (got[0], got[1], got[2]) == ("en", "de", "en") and set(got.values()) <= {"en", "de"} and len(got) == len(asked)
