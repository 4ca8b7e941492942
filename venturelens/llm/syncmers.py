"""Document fingerprints from closed syncmers.

A text is a sequence of words, or of characters where it has no spaces.  Of all runs of K words, those are anchors whose smallest
inner run of S words (by hash) lies at their start or end: closed syncmers (Edgar, PeerJ
2021).  Whether a run is an anchor depends on nothing around it, so the same passage gives
the same anchors in every text, at the same distances.  A fingerprint holds every anchor
with the position of its first word, so it shows which passages two texts share, where
they stand, and whether they come in the same order.  Short texts have few such runs or
none, so each of their words is an anchor too, and two short texts are compared by those.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venturelens.llm.text import let
from venturelens.llm.thresholds import small_side
from venturelens.session import cut_lineage

K, S = 6, 2
# Texts of at most so many words have word anchors besides.  Longer ones always have syncmers.
SHORT = 32
# Marks word anchors in a fingerprint, as the highest bit of the position.
WORD_ANCHOR = 1 << 31
# Of text without spaces every character counts as a word, wherever it stands: such text is
# told by a run of more than 16 characters.
PIECE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,16}+(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"
# Neighbouring documents handled together, and the id ranges that even them out.
RUN, RANGES = 2_000, 256


def _pack(high: Column, low: Column) -> Column:
    """Two 32-bit numbers as one long that sorts by the first, then the second."""
    return F.shiftleft(high, 32).bitwiseOR(low.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def _high(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def _low(packed: Column) -> Column:
    return F.shiftright(F.shiftleft(packed, 32), 32)


def with_sketch(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add struct ``out``: hash and word position of every anchor of column ``text``, in text order.

    Field ``runs`` has the syncmers and ``words`` the word anchors, NULL for long texts.
    Every intermediate array is a column that later steps refer to more than once, which
    keeps Spark from computing it anew for each element.
    """
    words, inner = F.col("_words"), F.col("_inner")
    hashed = df.withColumn("_words", F.transform(F.regexp_extract_all(text, F.lit(PIECE), 0), lambda w: F.xxhash64(w)))
    paired = hashed.withColumn("_inner", F.when(F.size(words) >= K, F.transform(
        F.sequence(F.lit(0), F.size(words) - S), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(S)]))))
    span = K - S
    closed = F.filter(F.sequence(F.lit(0), F.size(inner) - 1 - span), lambda i: F.least(
        F.get(inner, i), F.get(inner, i + span)) <= reduce(F.least, [F.get(inner, i + j) for j in range(1, span)]))
    chosen = paired.withColumn("_closed", closed)
    runs = F.coalesce(F.transform("_closed", lambda i: _pack(
        F.xxhash64(*[F.get(words, i + j) for j in range(K)]), i)), F.array().cast("array<bigint>"))
    single = F.when(F.size(words) <= SHORT, F.transform(words, _pack))
    return chosen.withColumn(out, F.struct(runs.alias("runs"), single.alias("words"))).drop("_words", "_inner", "_closed")


def _numbered(hashes: Column) -> Column:
    """Make repeats differ: the n-th occurrence of a hash gets the same new value in every text."""
    def number(ordered: Column, repeats: Column) -> Column:
        # Equal hashes stand together, so how many come before one is found by halving.
        steps = F.transform(F.sequence(F.floor(F.log2(repeats)).cast("int"), F.lit(0), F.lit(-1)),
                            lambda e: F.pow(F.lit(2), e).cast("int"))

        def again(packed: Column, i: Column, steps: Column) -> Column:
            before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
                _high(F.get(ordered, i - n - step)) == _high(packed), n + step).otherwise(n))
            return let(before, lambda n: _pack(_low(packed), F.when(n == 0, _high(packed)).otherwise(
                F.xxhash64(_high(packed), n))))

        return let(steps, lambda known: F.transform(F.sort_array(F.transform(
            ordered, lambda packed, i: again(packed, i, known))), _low))

    return let(hashes, lambda h: let(F.size(h) - F.size(F.array_distinct(h)), lambda repeats: F.when(
        repeats == 0, h).otherwise(let(F.sort_array(F.transform(h, _pack)), lambda ordered: number(ordered, repeats)))))


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common, 0 to 1, lowered where their order differs.

    Common anchors are ranked by position in either text.  Their mean difference in rank,
    as a part of their number, is taken off: nothing for the same order, half for the reverse.
    Two short texts are compared by their words, all others by syncmers.
    """
    short = a["words"].isNotNull() & b["words"].isNotNull()

    def hashes(sketch: Column) -> Column:
        return _numbered(F.transform(F.when(short, sketch["words"]).otherwise(sketch["runs"]), _high))

    def ranked(common: Column) -> Column:
        return F.sort_array(F.transform(common, _pack))

    def share(keys: Column) -> Column:
        both = F.struct(F.array_intersect(keys["a"], keys["b"]).alias("a"), F.array_intersect(keys["b"], keys["a"]).alias("b"))
        return let(both, lambda common: F.when(F.size(common["a"]) == 0, 0.0).otherwise(
            2 * (F.size(common["a"]) - moved(common) / F.size(common["a"])) / (F.size(keys["a"]) + F.size(keys["b"]))))

    def moved(common: Column) -> Column:
        return F.when(common["a"] == common["b"], F.lit(0).cast("long")).otherwise(F.aggregate(
            F.zip_with(ranked(common["a"]), ranked(common["b"]), lambda x, y: F.abs(x - y)), F.lit(0).cast("long"), lambda n, d: n + d))

    empty = short & (F.size(a["words"]) == 0) & (F.size(b["words"]) == 0)
    return F.when(empty, 1.0).otherwise(let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), share))


def sketch_text(sketch: Column) -> Column:
    """Sixteen hex digits for each anchor: eight of its hash, eight of its position.

    Word anchors come last; their positions count from 80000000.
    """
    words = F.transform(F.coalesce(sketch["words"], F.array().cast("array<bigint>")), lambda w: w.bitwiseOR(F.lit(WORD_ANCHOR)))
    return F.array_join(F.transform(F.concat(sketch["runs"], words), lambda packed: F.lpad(F.lower(F.hex(packed)), 16, "0")), "")


def _run(doc_id: Column, bounds: list[int], parts: int) -> Column:
    """Number of the run a document belongs to; runs follow the order of ids."""
    marks = F.array(*[F.lit(b).cast("long") for b in bounds])
    at = F.greatest(F.size(F.filter(marks, lambda b: b <= doc_id)), F.lit(1))
    low, high = F.get(marks, at - 1), F.coalesce(F.get(marks, at), F.lit(bounds[-1] + 1).cast("long"))
    inside = (doc_id.cast("double") - low) / F.greatest(high.cast("double") - low, F.lit(1.0))
    return at.cast("long") * parts + F.least(F.greatest(F.floor(inside * parts), F.lit(0)), F.lit(parts - 1))


def with_next(docs: DataFrame, add: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the document with the next larger ``doc_id``.

    After the last document comes the first.  Documents are dealt into short runs of
    neighbouring ids, each with a copy of the next run's first document, so texts are
    shuffled once and no task holds more than a run.  ``add`` makes further columns from
    the dealt documents, which so need not be shuffled.
    """
    n, bounds = docs.agg(F.count("doc_id"), F.percentile_approx(
        "doc_id", [i / RANGES for i in range(RANGES)], 10_000)).first()
    bounds = sorted(set(bounds or [0]))
    dealt = docs.withColumn("_run", _run(F.col("doc_id"), bounds, 1 + n // (len(bounds) * RUN)))
    order = Window.orderBy("_run")
    firsts = dealt.groupBy("_run").agg(F.min("doc_id").alias("_first"))
    last = F.max("_run").over(Window.partitionBy())
    before = cut_lineage(firsts.select("_first", F.coalesce(F.lag("_run").over(order), last).alias("_before")))
    heads = dealt.join(small_side(before), F.col("doc_id") == F.col("_first")) \
        .select(*docs.columns, F.col("_before").alias("_run"), F.lit(1).alias("_copy"))
    rows = add(dealt.withColumn("_copy", F.lit(0)).unionByName(heads).repartition("_run"))
    follow = Window.partitionBy("_run").orderBy("_copy", "doc_id")
    return rows.select("*", *[F.lead(c).over(follow).alias(f"next_{c}") for c in columns]) \
        .filter("_copy = 0").drop("_copy", "_run")


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and the same text with its last quarter replaced.

    The last ``floor(n_chars / 4)`` characters give way to the first as many (or all) of the
    next document.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  NULL counts as empty; equal texts have
    equal fingerprints; a single document follows itself.  No rows give no rows, and further
    columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(texts, lambda dealt: with_sketch(dealt, "text", "sketch"), ["text", "sketch"])
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = rows.select("doc_id", "sketch", "next_sketch", F.char_length("text").cast("long").alias("n_chars"), F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - quarter),
        F.substring("next_text", F.lit(1), quarter)).alias("edited"))
    return with_sketch(edited, "edited", "edited_sketch").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        sketch_text(F.col("sketch")).alias("fingerprint"), sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
