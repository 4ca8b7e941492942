"""Token ids of a corpus in compressed, searchable shard files.

Documents are tokenised in id order and packed into shards.  A shard is one file with one
wavelet matrix (Claude, Navarro and Ordóñez, 2015): the highest bits of all ids form the
first bit-plane, and each further plane holds the next bits after the ids were split, in
order, into those with a 0 and those with a 1 before.  With running counts of ones beside
the planes, the same file answers what the id at any place is, how often an id occurs up to
a place and where it occurs, without being unpacked.

The files are Parquet tables with one row per shard, so Spark's committer replaces them as a
whole and a task that is repeated leaves no second copy.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from venturelens.llm.thresholds import small_side

# Tokens after which a shard is closed; its last document is always whole.
SHARD_TOKENS = 1 << 23
# UTF-8 bytes of text that one task tokenises.
TASK_BYTES = 1 << 26
# Bits between two stored counts of ones.
COUNT_EVERY = 512
# Characters of text and number of new words tokenised at a time, which bounds a task's memory.
CHUNK, NEW_WORDS = 1 << 21, 1 << 13
# Memory for the ids of words already seen, and what a word takes there beside its characters.
KNOWN_BYTES, WORD_BYTES = 1 << 27, 200
# Words of Latin letters only, which the tokenizer does not split.
PLAIN = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
# How byte-level vocabularies spell bytes: those without a visible character of their own take one from 256 on.
SPELT = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
SPACE = chr(SPELT[32])
# Kinds of bytes: parts of wider characters, letters, white space (with other controls) and the rest.
WIDE, LETTER, WHITE, OTHER = range(4)
KINDS = np.array([WIDE if b > 127 else LETTER if chr(b).isalpha() else WHITE if b <= 32 else OTHER for b in range(256)],
                 dtype=np.uint8)
# White space beyond ASCII, as the number that its UTF-8 bytes form.
WIDE_WHITE = [int.from_bytes(chr(c).encode()) for c in range(128, 0x3001) if chr(c).isspace()]
# Ids split by a bit at a time, which fit the processor's cache.
SPLIT = 1 << 15
# Places looked up together in a wavelet matrix.
LOOKUPS = 1 << 14

SHARD_SCHEMA = ("tokens long, doc_ids array<{id}>, lengths array<long>, zeros array<long>, planes array<binary>, "
                "counts array<binary>")


class WaveletMatrix:
    """Bit-planes of a sequence of ids with support for rank and select."""

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray], counts: list[np.ndarray]):
        self.size, self.zeros, self.planes, self.counts = size, zeros, planes, counts

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max(initial=0))
        bits, ids = max(1, top.bit_length()), ids.astype(np.min_scalar_type(top))
        zeros, planes, counts = [], [], []
        for shift in range(bits - 1, -1, -1):
            ones = (ids >> shift & 1).astype(bool)
            plane = np.packbits(ones)
            plane = np.pad(plane, (0, -len(plane) % (COUNT_EVERY // 8)))
            inside = np.bitwise_count(plane.reshape(-1, COUNT_EVERY // 8)).sum(axis=1, dtype=np.uint32)
            planes.append(plane)
            counts.append(np.concatenate(([0], np.cumsum(inside))).astype("<u4"))
            ids = np.concatenate([ids[i:i + SPLIT].take(np.flatnonzero(ones[i:i + SPLIT] == bit), mode="clip")
                                  for bit in (False, True) for i in range(0, max(len(ids), 1), SPLIT)])
            zeros.append(len(ids) - int(counts[-1][-1]))
        return cls(len(ids), zeros, planes, counts)

    def _ones(self, level: int, places: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        if len(places) > LOOKUPS:
            return np.concatenate([self._ones(level, places[i:i + LOOKUPS]) for i in range(0, len(places), LOOKUPS)])
        blocks = places // COUNT_EVERY
        found = self.counts[level][blocks].astype(np.int64)
        rest = places - blocks * COUNT_EVERY
        plane = self.planes[level].reshape(-1, COUNT_EVERY // 8)
        inside = np.nonzero(rest)[0]
        bits = np.unpackbits(plane[blocks[inside]], axis=1)
        found[inside] += (bits & (np.arange(COUNT_EVERY) < rest[inside, None])).sum(axis=1, dtype=np.int64)
        return found

    def _select(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Place of the zero or one of a plane that has ``number`` others of its kind before it."""
        if len(numbers) > LOOKUPS:
            return np.concatenate([self._select(level, bit, numbers[i:i + LOOKUPS])
                                   for i in range(0, len(numbers), LOOKUPS)])
        counts = self.counts[level].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * COUNT_EVERY - counts
        blocks = np.searchsorted(counts, numbers, side="right") - 1
        bits = np.unpackbits(self.planes[level].reshape(-1, COUNT_EVERY // 8)[blocks], axis=1) == bit
        return blocks * COUNT_EVERY + (np.cumsum(bits, axis=1) <= (numbers - counts[blocks])[:, None]).sum(axis=1)

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        places, ids = np.array(places, dtype=np.int64), np.zeros(len(places), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            bit = self.planes[level][places >> 3] >> (7 - (places & 7)) & 1
            ones = self._ones(level, places)
            places = np.where(bit == 1, zeros + ones, places - ones)
            ids = ids << 1 | bit
        return ids

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """First place of an id in the last order, and the place after its occurrences before ``end``."""
        edges = np.array([0, min(end, self.size)])
        if token < 0 or token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, edges)
            edges = zeros + ones if token >> (len(self.zeros) - 1 - level) & 1 else edges - ones
        return int(edges[0]), int(edges[1])

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before ``end``, or at all."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def locate(self, token: int) -> np.ndarray:
        """All places of an id, in order."""
        places = np.arange(*self._range(token, self.size))
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            places = self._select(level, bit, places - self.zeros[level] if bit else places)
        return places

    def unpack(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, dtype=np.min_scalar_type((1 << len(self.zeros)) - 1))
        for shift, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:zeros]
            before[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = before
        return ids.astype("<u4")


def splits_at_spaces(tokenizer) -> bool:
    """Whether texts can be cut before a lone space without changing their ids.

    That holds for byte-level vocabularies whose words start with their space.
    """
    parts = json.loads(tokenizer.to_str())
    words = parts["pre_tokenizer"] or {}
    return (words.get("type") == "ByteLevel" and words["use_regex"] and not words["add_prefix_space"]
            and not parts["normalizer"] and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                                                    for t in parts["added_tokens"]))


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers; repeated words are encoded once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word, self.known, self.held = splits_at_spaces(self.tokenizer), {}, 0
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for i in range(0, len(texts), NEW_WORDS)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + NEW_WORDS], add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words not seen before; plain ones need no splitting and go to the model at once."""
        plain, others = [], []
        for word in words:
            (plain if PLAIN.fullmatch(word) else others).append(word)
        tokenize = self.tokenizer.model.tokenize
        for word in plain:
            spelling = word.decode("latin-1")
            ids = [t.id for t in tokenize(spelling.replace(" ", SPACE) if word.isascii() else spelling.translate(SPELT))]
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        self.known.update(zip(others, self._encode([w.decode() for w in others])))
        self.held += sum(map(len, words)) + WORD_BYTES * len(words)

    def _borders(self, texts: list[str], chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where words start among the bytes of all texts.

        The tokenizer always splits between a letter and another ASCII character, and before a
        space that follows no white space.  A text with one of its special tokens stays whole.
        """
        cut = np.zeros(len(chars), dtype=bool)
        kind = KINDS[chars]
        cut[1:] = (kind[:-1] == LETTER) & (kind[1:] > LETTER)
        spaces = np.flatnonzero(chars == 32)
        spaces = spaces[(spaces > 2) & (kind[spaces - 1] != WHITE)]
        wide = spaces[chars[spaces - 1] > 127]
        last = [chars[wide - i].astype(np.int32) << 8 * (i - 1) for i in (1, 2, 3)]
        cut[spaces] = True
        cut[wide[np.isin(last[0] | last[1], WIDE_WHITE) | np.isin(last[0] | last[1] | last[2], WIDE_WHITE)]] = False
        for i, text in enumerate(texts):
            if any(mark in text for mark in self.marks):
                cut[starts[i]:starts[i + 1]] = False
        cut[starts[:-1][np.diff(starts) > 0]] = True
        return np.append(np.flatnonzero(cut), len(chars))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        spelt = [t.encode() for t in texts]
        starts = np.concatenate(([0], np.cumsum([len(t) for t in spelt], dtype=np.int64)))
        if not starts[-1]:
            return [b""] * len(texts)
        joined = b"".join(spelt)
        borders = self._borders(texts, np.frombuffer(joined, dtype=np.uint8), starts)
        words = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1,
                                      [None, pa.py_buffer(borders), pa.py_buffer(joined)]).dictionary_encode()
        if self.held > KNOWN_BYTES:
            self.known.clear()
            self.held = 0
        distinct = _values(words.dictionary, np.arange(len(words.dictionary) + 1))
        self._learn([w for w in distinct if w not in self.known])
        found = [self.known[w] for w in distinct]
        return _values(pa.array(found, pa.large_binary()).take(words.indices), np.searchsorted(borders, starts))


def _values(rows: pa.LargeBinaryArray, borders: np.ndarray) -> list[bytes]:
    """The joined bytes of the rows between each two borders."""
    joined, ends = rows.buffers()[2].to_pybytes(), np.frombuffer(rows.buffers()[1], dtype=np.int64)[borders].tolist()
    return [joined[a:b] for a, b in zip(ends, ends[1:])]


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of consecutive rows, about ``CHUNK`` characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                      shard_tokens: int = SHARD_TOKENS, task_bytes: int = TASK_BYTES, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenise documents in ascending id order into shard files that replace those at ``path``.

    ``end_id`` follows every document; NULL and empty texts consist of it alone.  A NULL id
    comes first; rows with equal ids are ordered by a hash of their text, and repeated rows
    are all written.  No rows give a table without shards; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    ordered = rows.withColumn("tie", F.xxhash64("text")) \
        .repartitionByRange(size // task_bytes + 1, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    kind = rows.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()
    types = (pa.int64(), pa.int64(), pa.list_(to_arrow_type(rows.schema["doc_id"].dataType)), pa.list_(pa.int64()),
             pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = Encoder(shared.value), 0
        doc_ids, parts, lengths, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), dtype="<u4"))
            row = {"number": number, "tokens": held, "doc_ids": doc_ids, "lengths": lengths, "zeros": matrix.zeros,
                   "planes": [p.tobytes() for p in matrix.planes], "counts": [c.tobytes() for c in matrix.counts]}
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for ids, texts in _chunks(batches):
            for doc_id, tokens in zip(ids, encode(texts)):
                doc_ids.append(doc_id)
                parts.append(tokens + end)
                lengths.append(len(tokens) // 4 + 1)
                held += lengths[-1]
                if held >= shard_tokens:
                    yield shard()
                    number += 1
                    doc_ids, parts, lengths, held = [], [], [], 0
        if doc_ids:
            yield shard()

    shards = ordered.select("doc_id", "text").mapInArrow(pack, "number long, " + SHARD_SCHEMA.format(id=kind))
    # The name of a shard sorts like its documents: first the task's range of ids, then its place there.
    (shards.withColumn("shard", F.format_string("%08d-%08d", F.spark_partition_id(), "number")).drop("number")
     .write.mode("overwrite").option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path))


def _read_shards(spark: SparkSession, path: str, columns: tuple[str, ...],
                 answer: Callable[[WaveletMatrix, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``answer`` says about every shard, from its matrix and the named ``columns`` of its row."""
    shards = spark.read.parquet(path)
    if "first" in columns:
        # How many ids all shards before have: a running sum over a few bytes per shard.
        before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        firsts = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
        shards = shards.join(small_side(firsts), "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tokens, zeros, planes, counts = (batch.column(c)[i].as_py() for c in ("tokens", "zeros", "planes", "counts"))
                matrix = WaveletMatrix(tokens, zeros, [np.frombuffer(p, dtype=np.uint8) for p in planes],
                                       [np.frombuffer(c, dtype="<u4") for c in counts])
                yield answer(matrix, batch.slice(i, 1))

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return shards.select("tokens", "zeros", "planes", "counts", *columns).mapInArrow(read, schema.format(id=kind))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``ids`` are little-endian 32-bit numbers."""
    def unpack(matrix: WaveletMatrix, row: pa.RecordBatch) -> pa.RecordBatch:
        ids, lengths = matrix.unpack().tobytes(), row.column("lengths").flatten().to_numpy()
        ends = np.cumsum(lengths)
        texts = [ids[a * 4:b * 4] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
        return pa.RecordBatch.from_arrays(
            [row.column("doc_ids").flatten(), pa.array(ends - lengths + row.column("first")[0].as_py(), pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return _read_shards(spark, path, ("doc_ids", "lengths", "first"), unpack,
                        "doc_id {id}, start long, n_tokens long, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``doc_id, place`` of every occurrence of an id, counted from its document's first id."""
    def find(matrix: WaveletMatrix, row: pa.RecordBatch) -> pa.RecordBatch:
        lengths, places = row.column("lengths").flatten().to_numpy(), matrix.locate(token)
        ends = np.cumsum(lengths)
        doc = np.searchsorted(ends, places, side="right")
        return pa.RecordBatch.from_arrays([row.column("doc_ids").flatten().take(pa.array(doc)),
                                           pa.array(places - (ends - lengths)[doc], pa.int64())], ["doc_id", "place"])

    return _read_shards(spark, path, ("doc_ids", "lengths"), find, "doc_id {id}, place long")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``shard, occurrences`` of an id, from the counts in the files."""
    def count(matrix: WaveletMatrix, row: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([row.column("shard"), pa.array([matrix.count(token)], pa.int64())],
                                          ["shard", "occurrences"])

    return _read_shards(spark, path, ("shard",), count, "shard string, occurrences long")
