"""Sampled SentencePiece segmentations with lossless decoding.

Training on several segmentations of the same text makes a model robust to how words are
cut (Kudo, ACL 2018).  All ways to cut a text into pieces of the vocabulary form a
lattice.  Forward filtering sums the probability of every way to reach a character;
backward sampling then walks from the end, choosing each piece in proportion, which draws
whole segmentations with exactly their probability.  The draws are seeded by the row's
key, so reruns, retries and other partitionings give the same pieces.

A merge-based vocabulary ranks its pieces but has no probabilities; by Zipf's law they are
taken as inverse to the rank.  Characters outside the vocabulary fall back to byte pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No piece joins a word to the space after it, so a text's lattice falls apart into these.
_UNIT = re.compile(r" *[^ ]+| +")
# Weight of a character spelt in bytes, relative to the most common piece.
BYTE_WEIGHT = 1e-9
# Units up to this length are filtered together with others of their length, longer ones one by one.
LONGEST_UNIT = 32
# Characters of a long unit whose steps are looked up at a time, and the longest piece.
BLOCK, LONGEST_PIECE = 65_536, 16
# Characters of text handled at a time, which bounds a task's memory.
CHUNK = 500_000
# Characters with a column of their own in the table of steps; others are searched for.
COLUMNS = 256


def load_vocabulary(path: str, sharpness: float = 1.0) -> tuple[dict[str, tuple[int, float]], list[int], list[bytes]]:
    """Pieces with id and weight, the ids of the 256 bytes, and the bytes of every id.

    ``sharpness`` above 1 favours common pieces, below 1 it evens segmentations out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known, spelt, out = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            spelt[value] = i
            out.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            out.append(b"")
        else:
            text = piece.replace("▁", " ")
            known[text] = (i, (1 + min(-model.get_score(i), model.get_piece_size())) ** -sharpness)
            out.append(text.encode())
    return known, spelt, out


class Trie:
    """All pieces as steps from character to character; state 0 is a dead end, 1 the start."""

    def __init__(self, known: dict[str, tuple[int, float]], spelt: list[int]):
        states, self.spelt = {"": 1}, spelt
        for piece in known:
            for n in range(1, len(piece) + 1):
                states.setdefault(piece[:n], len(states) + 1)
        for value in range(128):  # one-byte characters always have a step, if only as that byte
            states.setdefault(chr(value), len(states) + 1)
        common = Counter(c for piece in known for c in piece)
        for value in range(128):
            common[chr(value)] += len(known)
        self.column = np.zeros(0x110000, dtype=np.uint8)
        for i, (c, _) in enumerate(common.most_common(COLUMNS - 1), 1):
            self.column[ord(c)] = i
        self.table = np.zeros((len(states) + 1, COLUMNS), dtype=np.min_scalar_type(len(states)))
        self.weight, self.piece = np.zeros(len(states) + 1), np.full(len(states) + 1, -1)
        rare = []
        for text, state in states.items():
            if text:
                before, char = states[text[:-1]], ord(text[-1])
                if self.column[char]:
                    self.table[before, self.column[char]] = state
                else:
                    rare.append((before << 21 | char, state))
            if text in known:
                self.piece[state], self.weight[state] = known[text]
            elif len(text) == 1 and text.isascii():
                self.piece[state], self.weight[state] = spelt[ord(text)], BYTE_WEIGHT
        self.rare = np.array(sorted(rare) or [(-1, 0)], dtype=np.int64)

    def step(self, state: np.ndarray, chars: np.ndarray, columns: np.ndarray) -> np.ndarray:
        after = self.table[state, columns]
        other = np.nonzero((columns == 0) & (state > 0))[0]
        if len(other):
            wanted = state[other].astype(np.int64) << 21 | chars[other]
            at = np.minimum(np.searchsorted(self.rare[:, 0], wanted), len(self.rare) - 1)
            after[other] = np.where(self.rare[at, 0] == wanted, self.rare[at, 1], 0)
        return after


def forward(trie: Trie, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter units of equal length, one per row of ``chars``.

    Returns, for every end position and piece length, the running probability of having
    come by a piece of at most that length, and the piece's id.  A character without a
    piece has minus its code point as id.
    """
    rows, length = chars.shape
    columns = trie.column[chars]
    longest = min(length, LONGEST_PIECE)
    ways = np.zeros((length + 1, rows, longest))
    ids = np.zeros((length + 1, rows, longest), dtype=np.int32)
    reach = np.ones(rows)
    for start in range(length):
        if start:  # each position's ways are complete once all earlier starts are done
            np.cumsum(ways[start], axis=1, out=ways[start])
            reach = ways[start][:, -1].copy()
            ways[start] /= reach[:, None]
        state = np.ones(rows, dtype=np.int32)
        for size in range(1, min(longest, length - start) + 1):
            at = start + size - 1
            state = trie.step(state, chars[:, at], columns[:, at])
            if size == 1:
                weight, piece = trie.weight[state], trie.piece[state]
                unknown = piece < 0
                ways[start + 1, :, 0] = reach * np.where(unknown, BYTE_WEIGHT, weight)
                ids[start + 1, :, 0] = np.where(unknown, -chars[:, at], piece)
            elif not state.any():
                break
            else:
                ways[start + size, :, size - 1] = reach * trie.weight[state]
                ids[start + size, :, size - 1] = trie.piece[state]
    np.cumsum(ways[length], axis=1, out=ways[length])
    ways[length] /= ways[length][:, -1:]
    return ways, ids


def _uniform(key: np.ndarray) -> np.ndarray:
    """Repeatable numbers in [0, 1) from 64-bit keys (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = key * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def _steps(trie: Trie, chars: np.ndarray, first: int, last: int) -> list[np.ndarray]:
    """All pieces that end after ``first`` and up to ``last``: end, length, weight and id, in that order."""
    columns = trie.column[chars[max(0, first - LONGEST_PIECE):last]]
    start = np.arange(max(0, first - LONGEST_PIECE), last)
    offset, state, found = start[0], np.ones(len(start), dtype=np.int32), []
    for size in range(1, LONGEST_PIECE + 1):
        inside = start + size <= last
        start, state = start[inside], state[inside]
        at = start + size - 1
        state = trie.step(state, chars[at], columns[at - offset])
        weight, piece = trie.weight[state], trie.piece[state]
        if size == 1:
            weight, piece = np.where(piece < 0, BYTE_WEIGHT, weight), np.where(piece < 0, -chars[at], piece)
        keep = (weight > 0) & (start + size > first)
        found.append((start[keep] + size, np.full(keep.sum(), size), weight[keep], piece[keep]))
        start, state = start[state > 0], state[state > 0]
    end, size, weight, piece = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((size, end))
    return [end[order], size[order], weight[order], piece[order]]


def _sample_long(trie: Trie, unit: str, seed: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ids of the pieces drawn for one unit of any length.

    Each position draws the piece it would be left by as soon as its sum is known, so only
    the last few sums are carried on from block to block, and the way back follows the draws.
    """
    chars = np.frombuffer(unit.encode("utf-32-le"), dtype="<u4").astype(np.int64)
    length, piece = np.zeros(len(chars) + 1, dtype=np.int8), np.zeros(len(chars) + 1, dtype=np.int32)
    sums = [1.0]
    for first in range(0, len(chars), BLOCK):
        last = min(first + BLOCK, len(chars))
        end, size, weight, ids = _steps(trie, chars, first, last)
        borders = np.searchsorted(end, np.arange(first + 1, last + 2)).tolist()
        with np.errstate(over="ignore"):
            draws = _uniform(seed + np.arange(first + 1, last + 1, dtype=np.uint64)).tolist()
        sizes, weights, picked = size.tolist(), weight.tolist(), []
        for low, high, draw in zip(borders, borders[1:], draws):
            ways = [sums[-sizes[i]] * weights[i] for i in range(low, high)]
            total = sum(ways)
            left, pick = draw * total, 0
            while pick < high - low - 1 and left >= ways[pick]:
                left -= ways[pick]
                pick += 1
            picked.append(low + pick)
            sums.append(total)
            if total < 1e-100:  # only the ratios of the sums matter
                sums = [x / total for x in sums[-LONGEST_PIECE:]]
        sums = sums[-LONGEST_PIECE:]
        length[first + 1:last + 1], piece[first + 1:last + 1] = size[picked], ids[picked]
    ends, at = [], len(chars)
    while at:
        ends.append(at)
        at -= int(length[at])
    ends = np.array(ends[::-1])
    return ends - length[ends], piece[ends]


def sample_pieces(trie: Trie, keys: list[int], texts: list[str]) -> list[np.ndarray]:
    """Piece ids of one segmentation of each text, drawn by its 64-bit key."""
    index: dict[str, int] = {}
    ends, words = [], []
    for text in texts:
        words += [index.setdefault(u, len(index)) for u in (_UNIT.findall(" " + text) if text else [])]
        ends.append(len(words))
    if not words:
        return [np.zeros(0, dtype=np.int32) for _ in texts]
    unit, ends = np.array(words), np.array(ends)
    distinct = list(index)
    lengths = np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct))
    # Where every unit starts among all characters, and the seed of its start.
    start = np.concatenate(([0], np.cumsum(lengths[unit])))
    borders = start[np.concatenate(([0], ends))]
    with np.errstate(over="ignore"):
        shift = np.array(keys, dtype=np.uint64) - borders[:-1].astype(np.uint64)
        seeds = np.repeat(shift, np.diff(ends, prepend=0)) + start[:-1].astype(np.uint64)
    batch = np.minimum(lengths, LONGEST_UNIT + 1)
    by_length = np.argsort(batch[unit], kind="stable")
    parts = np.searchsorted(batch[unit][by_length], np.arange(LONGEST_UNIT + 3))
    row = np.zeros(len(distinct), dtype=np.int64)
    places, drawn = [], []
    for length in np.unique(batch[batch <= LONGEST_UNIT]).tolist():
        own = np.nonzero(lengths == length)[0]
        row[own] = np.arange(len(own))
        chars = np.frombuffer("".join([distinct[i] for i in own]).encode("utf-32-le"), dtype="<u4")
        ways, ids = forward(trie, chars.reshape(len(own), length).astype(np.int64))
        who = by_length[parts[length]:parts[length + 1]]
        at = np.full(len(who), length)
        while len(who):  # walk every occurrence back by one piece
            rows = row[unit[who]]
            pick = (ways[at, rows] <= _uniform(seeds[who] + at.astype(np.uint64))[:, None]).sum(axis=1)
            pick = np.minimum(pick, ways.shape[2] - 1)
            drawn.append(ids[at, rows, pick])
            at = at - pick - 1
            places.append(start[who] + at)
            who, at = who[at > 0], at[at > 0]
    for who in by_length[parts[LONGEST_UNIT + 1]:].tolist():
        at, pieces = _sample_long(trie, distinct[unit[who]], seeds[who])
        places.append(start[who] + at)
        drawn.append(pieces)
    place = np.concatenate(places)
    order = np.argsort(place)
    cuts = np.searchsorted(place[order], borders[1:-1])
    return [_spell(p, trie.spelt) for p in np.split(np.concatenate(drawn)[order], cuts)]


def _spell(pieces: np.ndarray, spelt: list[int]) -> np.ndarray:
    """Replace characters without a piece by the pieces of their bytes."""
    if not (pieces < 0).any():
        return pieces
    return np.array([i for p in pieces.tolist() for i in ([p] if p >= 0 else [spelt[b] for b in chr(-p).encode()])],
                    dtype=np.int32)


def decode_pieces(pieces: pa.ListArray, out: pa.LargeBinaryArray) -> pa.Array:
    """The texts behind lists of piece ids, without the space that encoding puts first."""
    # The bytes of all pieces in a row are those of all texts; one more id keeps them from being none.
    spelt = out.take(pa.concat_arrays([pieces.values, pa.array([0], pieces.type.value_type)]))
    ends = np.frombuffer(spelt.buffers()[1], dtype=np.int64)[pieces.offsets.to_numpy()]
    texts = pa.Array.from_buffers(pa.large_string(), len(pieces), [None, pa.py_buffer(ends), spelt.buffers()[2]])
    return pa.compute.if_else(pieces.is_valid(), pa.compute.utf8_slice_codeunits(texts, 1), None).cast(pa.string())


def _sample_batch(trie: Trie, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``doc_id, pieces`` from ``doc_id, text, key``, about ``CHUNK`` bytes of text at a time."""
    size = np.cumsum(pa.compute.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
    borders = np.unique(np.concatenate(([0], np.nonzero(np.diff(size // CHUNK))[0] + 1, [len(batch)])))
    for first, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        part = batch.slice(first, end - first)
        texts = part.column(1).to_pylist()
        found = sample_pieces(trie, part.column(2).to_numpy().view(np.uint64).tolist(), [t or "" for t in texts])
        ends = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)),
                                          mask=pa.array([t is None for t in texts]))
        yield pa.RecordBatch.from_arrays([part.column(0), pieces], ["doc_id", "pieces"])


def sample_segmentations(docs: DataFrame, model_path: str, seed: int = 11, sharpness: float = 1.0,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, pieces``; NULL texts have NULL, empty ones no pieces.

    Rows with equal id and text get equal pieces, whatever their order or partition.  No rows
    give no rows, and further columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path, sharpness)[:2])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(*shared.value)
        for batch in batches:
            yield from _sample_batch(trie, batch)

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, pieces array<int>")


def decode_segmentations(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, pieces, text`` from ``doc_id, pieces``: exactly the text that was encoded."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_path)[2])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_pieces(batch.column(1), out)], ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, pieces array<int>, text string")
