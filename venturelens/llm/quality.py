"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is encoded
from the shapes of its words and how much it repeats; a gated attention layer weighs the
passages (Ilse, Tomczak and Welling, ICML 2018), and the document's score comes from
their weighted mean.  The weights are learnt from document labels alone, so a long text
can fail on the one passage that is junk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venturelens.llm.labels import labelled_sample

# Labelled documents used for fitting, at most.
MAX_LABELLED = 4_000
PASSAGE_WORDS = 64
# Longer words count as several, so that text without spaces has passages too.
PIECE = 40
# Buckets for word shapes, then: words new to the document, words equal to the one before.
SHAPES = 96
FEATURES = SHAPES + 2
HIDDEN, ATTENTION = 16, 8
STEPS, RATE, DECAY = 200, 0.05, 1e-4
REMEMBERED = 500_000
_RUNS = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a"), (re.compile(r"\d+"), "9"))


class Shapes(dict):
    """Shape bucket of raw words: letters and digits collapse, symbols stay."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        shape = word
        for runs, mark in _RUNS:
            shape = runs.sub(mark, shape)
        self[word] = bucket = xxhash.xxh32_intdigest(shape) % SHAPES
        return bucket


def pieces(text: str) -> list[str]:
    """The words of a text, long ones in pieces of bounded length."""
    words = text.split()
    if max(map(len, words), default=0) <= PIECE:
        return words
    return [word[i:i + PIECE] for word in words for i in range(0, len(word), PIECE)]


def encode_passages(text: str | None, shapes: Shapes) -> np.ndarray:
    """Feature rows of all passages of a text; a text without words is one row of zeros."""
    words = pieces(text or "")
    if not words:
        return np.zeros((1, FEATURES), dtype=np.float32)
    passage = np.arange(len(words)) // PASSAGE_WORDS
    count = int(passage[-1]) + 1
    bucket = np.fromiter(map(shapes.__getitem__, words), dtype=np.int64, count=len(words))
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    new = np.zeros(len(words))
    new[np.unique(ids, return_index=True)[1]] = 1
    again = np.concatenate(([0.0], ids[1:] == ids[:-1]))
    out = np.empty((count, FEATURES), dtype=np.float32)
    out[:, :SHAPES] = np.bincount(passage * SHAPES + bucket, minlength=count * SHAPES).reshape(count, SHAPES)
    out[:, SHAPES] = np.bincount(passage, new, count)
    out[:, SHAPES + 1] = np.bincount(passage, again, count)
    return np.sqrt(out / np.bincount(passage, minlength=count)[:, None]).astype(np.float32)


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
    """Activations for passages ``x``; ``bag`` numbers their documents, which begin at ``starts``."""
    h = np.tanh((x - w["mean"]) @ w["encode"] + w["shift"])
    t, g = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-h @ w["gate"]))
    logit = (t * g) @ w["attend"]
    e = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
    a = e / np.add.reduceat(e, starts)[bag]
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["bias"], -30, 30)))
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p}


def _bags(passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in passages])
    return np.concatenate(passages), np.concatenate(([0], np.cumsum(sizes)[:-1])), np.repeat(np.arange(len(sizes)), sizes)


def train(passages: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit encoder, attention and score together by Adam on the log loss of document labels."""
    rng = np.random.default_rng(seed)
    x, starts, bag = _bags(passages)
    rate = np.clip(labels.mean(), 0.01, 0.99)
    w = {"encode": rng.normal(0, 0.3, (FEATURES, HIDDEN)), "shift": np.zeros(HIDDEN),
         "value": rng.normal(0, 0.3, (HIDDEN, ATTENTION)), "gate": rng.normal(0, 0.3, (HIDDEN, ATTENTION)),
         "attend": np.zeros(ATTENTION), "score": rng.normal(0, 0.3, HIDDEN), "bias": np.log(rate / (1 - rate)),
         "mean": x.mean(axis=0)}
    learnt = [k for k in w if k != "mean"]
    first, second = {k: 0.0 for k in learnt}, {k: 0.0 for k in learnt}
    for step in range(1, STEPS + 1):
        f = _forward(w, x, starts, bag)
        error = (f["p"] - labels) / len(labels)
        to_z = error[:, None] * w["score"]
        pull = (f["h"] * to_z[bag]).sum(axis=1)
        to_logit = f["a"] * (pull - np.add.reduceat(f["a"] * pull, starts)[bag])
        to_t = to_logit[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
        to_g = to_logit[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
        to_h = (f["a"][:, None] * to_z[bag] + to_t @ w["value"].T + to_g @ w["gate"].T) * (1 - f["h"] ** 2)
        slope = {"encode": (x - w["mean"]).T @ to_h, "shift": to_h.sum(axis=0), "value": f["h"].T @ to_t,
                 "gate": f["h"].T @ to_g, "attend": (f["t"] * f["g"]).T @ to_logit,
                 "score": f["z"].T @ error, "bias": error.sum()}
        for k in learnt:
            d = slope[k] + DECAY * w[k]
            first[k] = 0.9 * first[k] + 0.1 * d
            second[k] = 0.999 * second[k] + 0.001 * d * d
            w[k] = w[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> dict[str, np.ndarray]:
    """Learn from at most ``most`` labelled documents (``labels``: ``doc_id, quality``).

    Only passage features of that bounded sample reach the driver.  Without labelled
    documents an untrained model scores every text one half.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        for batch in batches:
            rows = [encode_passages(t.as_py(), shapes).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["passages", "label"])

    rows = labelled_sample(docs, labels, "quality", most).select("text", "label") \
        .mapInArrow(encode, "passages binary, label int").collect()
    rows.sort(key=lambda r: bytes(r["passages"]))  # the same model however the sample was split over tasks
    passages = [np.frombuffer(r["passages"], dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    if not passages:
        passages, rows = [np.zeros((1, FEATURES), dtype=np.float32)] * 2, [{"label": 0}, {"label": 1}]
    return train(passages, np.array([float(r["label"] == 1) for r in rows]))


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, score, passages, focus``.

    ``score`` is the probability of the good label and ``focus`` the passage with the most
    attention, counted from 0.  NULL, empty and blank texts count as one empty passage;
    equal texts score the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, w = Shapes(), shared.value
        for batch in batches:
            scores, counts, focus = [], [], []
            for text in batch.column(1):
                x = encode_passages(text.as_py(), shapes)
                f = _forward(w, x, np.array([0]), np.zeros(len(x), dtype=int))
                scores.append(float(f["p"][0]))
                counts.append(len(x))
                focus.append(int(f["a"].argmax()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(counts, pa.int32()),
                 pa.array(focus, pa.int32())], ["doc_id", "score", "passages", "focus"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                  "score double, passages int, focus int")
