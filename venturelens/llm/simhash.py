"""Near duplicates by SimHash fingerprints, linked with the general pigeonhole principle.

A text's fingerprint has a bit set where over half of its word shingles' hashes have it
set (Charikar, STOC 2002).  Fingerprints link at a few differing bits.  To find the
links without comparing all pairs, the 64 bits are cut into partitions with thresholds
of their own: if the thresholds plus one add up to the maximum distance plus one, two
linked fingerprints differ by no more than its threshold in at least one partition
(Qin, Wang, Xiao, Wang, Lin and Wang, ICDE 2018).  So only fingerprints that nearly agree
in one partition are compared, and every link is found.

Bits that tend to agree with each other go into the same partition, which leaves the
others more selective.  Dynamic programming picks partitions and thresholds with the
lowest estimated cost from the fingerprints' own statistics: few wide partitions probed
with flipped bits pay off in large corpora, many narrow exact ones in small corpora.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.operators.components import component_labels
from venturelens.session import cut_lineage

BITS, BLOCK = 64, 8
BLOCKS = BITS // BLOCK
HASH_SEED = 42
# Cost of checking one candidate pair, relative to shuffling one index or probe row.
CHECK_COST = 0.1
# Shingle hashes turned into bit counts at a time, which bounds memory for long texts.
CHUNK = 65_536


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as an unsigned number; a text without words has 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    first = np.concatenate(([0], ends[:len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(last), CHUNK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(first[at:at + CHUNK].tolist(), last[at:at + CHUNK].tolist())], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, code``: the fingerprint of every whole text as a signed 64-bit number."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, code long")


def _bit_matrix(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(codes: DataFrame, cells: int, count) -> np.ndarray:
    """Sum of one ``count`` vector of ``cells`` numbers per batch, over all rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            total += count(batch.column(0).to_numpy().view(np.uint64))
        held = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["cell", "n"])

    sums = codes.select("code").mapInArrow(partial, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(cells)
    for cell, n in sums.collect():
        out[cell] = n
    return out


def bit_order(agreement: np.ndarray, total: float) -> list[int]:
    """Bits in an order that puts correlated ones into the same block of eight.

    ``agreement[i, j]`` counts codes with both bits set.  Each block starts with the
    strongest pair left and takes the bit that correlates most with it until full.
    """
    mean = np.diag(agreement) / total
    cov = agreement / total - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    strength = np.abs(cov / np.outer(scale, scale))
    np.fill_diagonal(strength, 0)
    left, order = set(range(BITS)), []
    while left:
        rest = sorted(left)
        block = [rest[int(np.argmax(strength[np.ix_(rest, rest)].max(axis=1)))]]
        while len(block) < BLOCK:
            rest = [b for b in rest if b not in block]
            block.append(rest[int(np.argmax(strength[np.ix_(rest, block)].sum(axis=1)))])
        order += block
        left -= set(block)
    return order


def allocate(histograms: np.ndarray, distance: int) -> list[tuple[int, int, int]]:
    """Cheapest probed partitions as ``(first_block, end_block, threshold)``.

    ``histograms[b, v]`` counts codes whose block ``b`` has value ``v``.  Two random codes'
    distance within a partition is estimated from those of its blocks, taken as
    independent.  A partition with threshold ``e`` uses ``e + 1`` of ``distance + 1`` units;
    blocks may also stay out of every probed partition.
    """
    total = histograms[0].sum()
    values = np.arange(1 << BLOCK)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    near = []
    for h in histograms / max(total, 1):
        pairs = np.outer(h, h)
        near.append(np.array([pairs[apart == d].sum() for d in range(distance + 1)]))

    def cost(a: int, b: int, e: int) -> float:
        spread = np.array([1.0])
        for block in near[a:b]:
            spread = np.convolve(spread, block)[:distance + 1]
        probes = sum(comb((b - a) * BLOCK, k) for k in range(e + 1))
        return total * (1 + probes) + CHECK_COST * total * total * spread[:e + 1].sum()

    best: dict[tuple[int, int], tuple[float, list]] = {(BLOCKS, 0): (0.0, [])}
    for at in range(BLOCKS - 1, -1, -1):
        for units in range(distance + 2):
            options = [best[at + 1, units]] if (at + 1, units) in best else []
            for end in range(at + 1, BLOCKS + 1):
                for e in range(units):
                    if (end, units - e - 1) in best:
                        rest, parts = best[end, units - e - 1]
                        options.append((cost(at, end, e) + rest, [(at, end, e), *parts]))
            if options:
                best[at, units] = min(options, key=lambda o: o[0])
    return best[0, distance + 1][1]


def _probes(part: int, value: Column, flips: list[int]) -> Column:
    """Keys under which codes that nearly agree in a partition are looked up."""
    masks = F.array(*[F.lit(f).cast("long") for f in flips])
    return F.transform(masks, lambda m: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(m).alias("value")))


def code_links(codes: DataFrame, distance: int) -> DataFrame:
    """``src, dst``: every pair of different codes of column ``code`` within ``distance`` bits.

    ``codes`` holds each code once.  A code has a bounded number of neighbours, so the
    links grow with the codes and not with the square of a group of copies.
    """
    total = codes.count()
    both = _summed(codes, BITS * BITS, lambda c: (lambda m: (m.T @ m).astype(np.int64).ravel())(
        _bit_matrix(c).astype(np.float64)))
    order = bit_order(both.reshape(BITS, BITS), max(total, 1))

    def reordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bit_matrix(batch.column(0).to_numpy().view(np.uint64))[:, order]
            moved = np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view("<i8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(moved)], ["code", "moved"])

    moved = cut_lineage(codes.select("code").mapInArrow(reordered, "code long, moved long"))
    histograms = _summed(moved.select(F.col("moved").alias("code")), BLOCKS << BLOCK, lambda c: np.bincount(
        (c.astype("<u8").view(np.uint8).reshape(-1, 8) + (np.arange(BLOCKS) << BLOCK)).ravel(),
        minlength=BLOCKS << BLOCK)).reshape(BLOCKS, 1 << BLOCK)
    index, probes = [], []
    for part, (first, end, threshold) in enumerate(allocate(histograms, distance)):
        width = (end - first) * BLOCK
        value = F.shiftrightunsigned("moved", first * BLOCK).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))
        flips = [sum(1 << b for b in chosen) for k in range(threshold + 1) for chosen in combinations(range(width), k)]
        flips = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
        index.append(F.struct(F.lit(part).alias("part"), value.alias("value")))
        probes.append(_probes(part, value, flips))
    held = moved.select(F.col("moved").alias("a"), F.col("code").alias("src"), F.explode(F.array(*index)).alias("key")) \
        .select("a", "src", "key.part", "key.value")
    asked = moved.select(F.col("moved").alias("b"), F.col("code").alias("dst"), F.explode(F.concat(*probes)).alias("key")) \
        .select("b", "dst", F.col("key.part").alias("_part"), F.col("key.value").alias("_value"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return held.join(asked, (F.col("part") == F.col("_part")) & (F.col("value") == F.col("_value"))
                     & (F.col("a") < F.col("b")) & close).select("src", "dst").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased;
    shingles keep their repeats.  A text of fewer words than a shingle is one shingle.  A
    NULL, empty or blank text has fingerprint zero and links like any other.
    ``component_id`` is the smallest id reachable over links, itself included.  Repeated
    rows share their answer.  No rows give no rows; other columns are ignored.
    """
    rows = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    codes = cut_lineage(rows.groupBy("code").agg(F.min("doc_id").alias("first")))
    links = code_links(codes, distance)
    # The smallest id of each code names it, so that labels are ids as well.
    named = links.join(codes.select(F.col("code").alias("src"), F.col("first").alias("a")), "src") \
        .join(codes.select(F.col("code").alias("dst"), F.col("first").alias("b")), "dst")
    labels = component_labels(named.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    groups = cut_lineage(codes.join(labels, codes["first"] == labels["node"], "left")
                         .select("code", F.coalesce("label", "first").alias("component_id")))
    return rows.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
