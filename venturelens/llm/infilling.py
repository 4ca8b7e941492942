"""Fill-in-middle training texts by in-place block rotation.

A model learns to fill gaps from documents whose middle part is moved to the end (Bavarian
et al., 2022).  Each text is cut twice between tokens and gets a sentinel before each part.
The parts are then exchanged inside one buffer: reversing two neighbouring blocks one by one
and both together swaps them without a second copy.  The same steps in the opposite
direction give back the exact text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
# Percent of texts that are transformed, and of those the percent that start with the suffix.
INFILLED, SUFFIX_FIRST = 90, 20
# Bytes exchanged at a time, which is all that a reversal needs beside the text.
BLOCK = 1 << 16


def reverse(buffer: np.ndarray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in place."""
    while end - start > 1:
        size = min(BLOCK, (end - start) // 2)
        left = buffer[start:start + size].copy()
        buffer[start:start + size] = buffer[end - size:end][::-1]
        buffer[end - size:end] = left[::-1]
        start, end = start + size, end - size


def rotate(text: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` of a text."""
    buffer = np.frombuffer(text, dtype=np.uint8)
    reverse(buffer, start, middle)
    reverse(buffer, middle, end)
    reverse(buffer, start, end)


def token_starts(text: bytes) -> np.ndarray:
    """Where the tokens of UTF-8 text start: runs of ASCII letters, and every other character."""
    codes = np.frombuffer(text, dtype=np.uint8)
    letter = ((codes | 32) - 97).astype(np.uint8) < 26
    starts = (codes & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def characters(text: bytes) -> int:
    """Code points in UTF-8 text."""
    return len(text) - int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) == 0x80))


def infill(text: bytes, key: str, marks: tuple[bytes, ...], infilled: int = INFILLED,
           suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, bytes]:
    """Tokens, form, characters of prefix and middle, and the transformed text.

    The four random numbers behind the cuts and the form come from the hash of ``key``.
    Texts that hold a sentinel stay plain, because they could not be restored.
    """
    starts = token_starts(text)
    n, drawn = len(starts), hashlib.sha256(key.encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 16, 4))
    if not text or h3 % 100 >= infilled or any(m in text for m in marks):
        return n, "plain", None, None, text
    places = [*sorted((h1 % (n + 1), h2 % (n + 1)))]
    first, second = (int(starts[p]) if p < n else len(text) for p in places)
    prefix, suffix, middle = marks
    out = bytearray(text)
    out[second:second] = suffix
    out[first:first] = middle
    out[0:0] = prefix
    # Now prefix, middle and suffix stand in their old order, each behind its mark.
    at_middle = len(prefix) + first
    at_suffix = at_middle + len(middle) + second - first
    form = "spm" if h4 % 100 < suffix_first else "psm"
    rotate(out, 0 if form == "spm" else at_middle, at_suffix, len(out))
    return n, form, characters(text[:first]), characters(text[first:second]), bytes(out)


def restore(output: bytes, form: str, marks: tuple[bytes, ...]) -> bytes:
    """The text behind a transformed one."""
    if form == "plain":
        return output
    prefix, suffix, middle = marks
    out = bytearray(output)
    at_suffix, at_middle = out.find(suffix), out.find(middle)
    if form == "spm":  # suffix | prefix, middle
        at_prefix = out.find(prefix)
        rotate(out, 0, at_prefix, len(out))
        at_middle, at_suffix = at_middle - at_prefix, len(out) - at_prefix
    else:  # prefix, suffix | middle
        rotate(out, at_suffix, at_middle, len(out))
        at_middle, at_suffix = at_suffix, at_suffix + len(out) - at_middle
    del out[at_suffix:at_suffix + len(suffix)]
    del out[at_middle:at_middle + len(middle)]
    del out[:len(prefix)]
    return bytes(out)


def infill_documents(docs: DataFrame, seed: int = 1, infilled: int = INFILLED, suffix_first: int = SUFFIX_FIRST,
                     sentinels: tuple[str, str, str] = SENTINELS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain'
    (unchanged); the lengths are NULL for plain texts.  NULL texts count as empty and stay
    plain.  The cuts depend on seed and id alone, so repeated rows and reruns agree; a NULL
    id draws like an empty one.  No rows give no rows; other columns are ignored.
    """
    marks = tuple(s.encode() for s in sentinels)
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            found = [infill(t.as_py(), k.as_py(), marks, infilled, suffix_first)
                     for k, t in zip(batch.column(1), batch.column(2))]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), types)] if found else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    done = rows.mapInArrow(transform, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                                      "output binary")
    return done.withColumn("output", F.col("output").cast("string"))


def restore_documents(infilled: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Add ``restored``, the exact text behind ``output`` and ``form``, to transformed documents.

    A NULL output stays NULL.  Other columns pass through, but an old ``restored`` is replaced.
    """
    marks = tuple(s.encode() for s in sentinels)
    rows = infilled.drop("restored").withColumn("output", F.col("output").cast("binary"))
    at = [rows.columns.index(c) for c in ("output", "form")]

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [restore(o.as_py(), f.as_py(), marks) if o.is_valid else None
                     for o, f in zip(*(batch.column(i) for i in at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "restored"])

    done = rows.mapInArrow(back, rows.withColumn("restored", F.col("output")).schema)
    return done.withColumns({c: F.col(c).cast("string") for c in ("output", "restored")})
