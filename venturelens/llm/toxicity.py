"""Toxic passages as maximum-scoring segments of word log-odds.

A word's weight is its log-odds between toxic and clean labelled documents, shrunk by a
Dirichlet prior centred on both classes' common rate (Monroe, Colaresi and Quinn, 2008),
less a fixed drift that makes ordinary text score below zero.  Word beginnings are
weighed the same way, so that an inflected form never seen before counts like its stem.
Text without spaces has no word beginnings to go by: there, character runs from every
place are weighed, a few places counting as one word.  One linear scan finds all
disjoint maximum-scoring segments of a text (Ruzzo and Tompa, ISMB 1999).  Extreme-value
theory (Karlin and Altschul, PNAS 1990) says how many segments of a given score chance
alone puts into a clean text of that length; segments expected less than once are
significant, and their normalised scores add up to the document's evidence, which a
logistic curve turns into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venturelens.llm.labels import labelled_sample, logistic_fit

# Labelled documents used for fitting, at most.
MAX_LABELLED = 20_000
# Pseudo-documents behind each word's common rate, and what a word costs a segment.
PRIOR_MASS, DRIFT = 20.0, 0.5
# Lengths of the word beginnings that have weights of their own.
STEMS = range(3, 8)
_NOT_WORD = re.compile(r"[\W_]+")
# Words of more letters, and those in scripts written without spaces, count as unspaced text.
LONG = 20
_UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\U00020000-\U0003FFFF]")
# Places in unspaced text that count as one word, and lengths of the character runs from each.
STRIDE, GRAMS = 4, range(2, 8)
# Begins the tokens that stand for a stretch of unspaced text.
UNSPACED = "\x1f"
# Distinct raw words whose weights a task remembers before it starts afresh.
REMEMBERED = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Positive word weights, extreme-value parameters and the logistic curve."""

    weights: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = -4.0
    slope: float = 1.0

    def probability(self, evidence: float) -> float:
        return 1 / (1 + exp(-min(max(self.intercept + self.slope * log1p(evidence), -30), 30)))


def tokens(text: str) -> list[str]:
    """The words of a text; unspaced ones give a token for every few characters."""
    words = text.split()
    if text.isascii() and max(map(len, words), default=0) <= LONG:
        return words
    out = []
    for word in words:
        if len(word) <= LONG and (word.isascii() or not _UNSPACED.search(word)):
            out.append(word)
            continue
        for part in _NOT_WORD.split(word.lower()):
            if len(part) > LONG or _UNSPACED.search(part):
                out += [UNSPACED + part[i:i + STRIDE + GRAMS[-1] - 1] for i in range(0, len(part), STRIDE)]
            elif part:
                out.append(part)
    return out


def forms(token: str) -> set[str]:
    """What a token is known by: its words and, marked by a hyphen, their beginnings.

    Words joined by punctuation count one by one and as a whole.  A stretch of unspaced text
    is known by the character runs in it, and by words that are long enough not to be chance.
    """
    if token.startswith(UNSPACED):
        runs = {token[i:i + n] for i in range(1, STRIDE + 1) for n in GRAMS if i + n <= len(token)}
        return {run + "-" for run in runs} | {run for run in runs if len(run) > STRIDE}
    parts = [part for part in _NOT_WORD.split(token.lower()) if part]
    words = {"".join(parts), *(part for part in parts if len(part) > 1)} - {""}
    return words | {word[:n] + "-" for word in words for n in STEMS if n < len(word)}


class Forms(dict):
    """Forms of tokens, made once each."""

    def __missing__(self, word: str) -> set[str]:
        if len(self) >= REMEMBERED // 10:
            self.clear()
        self[word] = found = forms(word)
        return found


class Weights(dict):
    """Weight of tokens, looked up once each."""

    def __init__(self, known: dict[str, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = weight = max((self.known.get(f, -DRIFT) for f in forms(word)), default=-DRIFT)
        return weight


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments as ``(first, end, score)``, in linear time.

    Only positive weights can open a segment, so the scan visits just those.
    """
    total = np.concatenate(([0.0], np.cumsum(weights)))
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, last lower one
    for i in np.nonzero(weights > 0)[0].tolist():
        first, end, before, after = i, i + 1, total[i], total[i + 1]
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= after:
                found.append((first, end, before, after, at))
                break
            first, before = found[at][0], found[at][2]
            lower = found[at][4]
            del found[at:]
            at = lower
    return [(first, end, after - before) for first, end, before, after, _ in found]


def toxic_passages(text: str | None, model: ToxicityModel, weights: Weights) -> tuple[float, list]:
    """Evidence and the significant passages ``(first_word, end_word, normalised_score)``."""
    values = np.fromiter(map(weights.__getitem__, tokens(text or "")), dtype=float)
    if not (values > 0).any():
        return 0.0, []
    chance = log(max(model.rate * len(values), 1e-9))
    passages = [(first, end, model.decay * score - chance) for first, end, score in maximal_segments(values)]
    passages = [p for p in passages if p[2] > 0]
    return sum(p[2] for p in passages), passages


def _word_weights(sample: DataFrame) -> dict[str, float]:
    """Words that speak for toxicity, from document counts over two folds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Forms()
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label == 1].update({f for w in set(tokens(text)) for f in known[w]})
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(
                pa.array([s[w] for w in words], pa.int64()) for s in seen)], ["word", "clean", "toxic"])

    counts = sample.filter("fold < 2").select("text", "label").mapInArrow(count, "word string, clean long, toxic long") \
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    documents = {r[0]: r[1] for r in sample.filter("fold < 2").groupBy("label").count().collect()}
    toxic, clean = documents.get(1, 0), sum(documents.values()) - documents.get(1, 0)
    if not toxic or not clean:
        return {}
    share = toxic / (toxic + clean)
    for_, against = F.col("toxic") + PRIOR_MASS * share, F.col("clean") + PRIOR_MASS * (1 - share)
    # One standard error less, so that a few chance meetings don't make a word toxic.
    odds = F.log(for_ / toxic) - F.log(against / clean) - F.sqrt(1 / for_ + 1 / against) - DRIFT
    # The fitting sample bounds the words; those that don't speak for toxicity share one weight.
    return dict(counts.select("word", odds.alias("w")).filter("w > 0").collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """Learn a model from at most ``most`` labelled documents (``labels``: ``doc_id, toxic``).

    Two thirds of the sample give the word weights, the rest the calibration.  Without
    documents of both classes every text scores the same low probability.
    """
    sample = labelled_sample(docs, labels, "toxic", most)
    words = _word_weights(sample)
    if not words:
        return ToxicityModel({})

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Weights(words)
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = [weights[w] for w in tokens(text)]
                segments = maximal_segments(np.array(values, dtype=float))
                rows.append((label, len(values), [v for v in values if v > 0], [s for _, _, s in segments]))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("label", "n", "positive", "segments"), r)) for r in rows],
                pa.schema([("label", pa.int32()), ("n", pa.int64()), ("positive", pa.list_(pa.float64())),
                           ("segments", pa.list_(pa.float64()))]))

    rows = sample.filter("fold = 2").select("text", "label").mapInArrow(
        best, "label int, n long, positive array<double>, segments array<double>").collect()
    clean = [r for r in rows if r["label"] != 1 and r["n"]]
    length = np.array([r["n"] for r in clean], dtype=float)
    decay = _decay(np.array([w for r in clean for w in r["positive"]]), length.sum())
    peak = np.array([max(r["segments"], default=0.0) for r in clean])
    rate = len(clean) / max(float((length * np.exp(-decay * peak)).sum()), 1e-9)
    evidence = [log1p(sum(max(0.0, decay * s - log(max(rate * r["n"], 1e-9))) for s in r["segments"])) for r in rows]
    intercept, slope = logistic_fit(evidence, [r["label"] == 1 for r in rows])
    return ToxicityModel(words, decay, rate, intercept, slope)


def _decay(positive: np.ndarray, words: float) -> float:
    """The positive root of E[exp(decay * weight)] = 1 over the words of clean texts."""
    def excess(x: float) -> float:
        return (np.exp(x * positive).sum() + (words - len(positive)) * exp(-x * DRIFT)) / max(words, 1) - 1

    low, high = 0.0, 2.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(low, 0.05)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, score, passages``.

    ``score`` is the probability of the toxic label; ``passages`` lists the significant
    ones as positions ``first`` and ``end`` in ``tokens(text)`` with their normalised ``score``.  NULL and
    empty texts have no passage and the lowest probability; equal texts score the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    passage = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(**shared.value)
        weights = Weights(fitted.weights)
        for batch in batches:
            found = [toxic_passages(t.as_py(), fitted, weights) for t in batch.column(1)]
            scores = [fitted.probability(e) for e, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array([[dict(zip(("first", "end", "score"), p)) for p in ps] for _, ps in found], passage)],
                ["doc_id", "score", "passages"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, "
                                  "passages array<struct<first: int, end: int, score: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The documents, all columns as they are, whose probability of being toxic is below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(**shared.value)
        weights = Weights(fitted.weights)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array([fitted.probability(toxic_passages(t.as_py(), fitted, weights)[0]) < threshold
                                         for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
