"""Near-duplicate headline titles and the stories they form.

A title's *normal form* is its lower-cased words joined by single spaces and its
*word set* the distinct words.  Two normal forms are near copies when their word
sets have Jaccard similarity at least ``t``.

Finding all such pairs without comparing every title with every other uses prefix
filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006; Bayardo, Ma and Srikant, WWW
2007): order each set's words from rarest to most common.  Two sets that share at least
``o`` words have their ``k`` rarest shared words among the first ``n - o + k`` of each,
so titles meet on groups of ``k`` words.  The sizes of two near copies fix ``o``, hence
a title looks for partners of each size apart.  That keeps headlines of one pattern
("... shuts down after failed round") from all meeting each other: their rare words
differ, and a pattern alone only meets titles one word shorter.  An exact check removes
the rest.

Stories are the connected components of the near-copy graph (see
:mod:`venturelens.operators.components`).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.functions.text import lower_words
from venturelens.operators.components import component_labels

DEFAULT_THRESHOLD = Fraction(4, 5)
# Distinct words of a short title at most, and the words on which short and long ones meet.
SHORT_TITLE, SHORT_GROUP, LONG_GROUP = 14, 6, 2


def _fraction(threshold: float | Fraction) -> Fraction:
    frac = Fraction(threshold).limit_denominator(10_000)
    if not Fraction(1, 2) <= frac <= 1:
        raise ValueError("threshold must be from 0.5 to 1")
    return frac


def normal_form(title: Column) -> Column:
    """Lower-cased words of a title, joined by single spaces."""
    return F.array_join(lower_words(title), " ")


def title_nodes(raw: DataFrame) -> DataFrame:
    """Distinct non-empty normal forms of non-NULL titles, with their word sets."""
    forms = raw.filter(F.col("title").isNotNull()).select(normal_form(F.col("title")).alias("title")) \
        .filter(F.col("title") != "").distinct()
    return forms.withColumn("words", F.array_distinct(F.split("title", " ")))


def _word_pairs(words: Column) -> Column:
    """All pairs of words in their given order, joined by a space."""
    return F.flatten(F.transform(words, lambda first, i: F.transform(
        F.slice(words, i + 2, F.size(words)), lambda second: F.concat_ws(" ", first, second))))


def _all_but(words: Column, left_out: int) -> Column:
    """All groups that remain when ``left_out`` words are left out, each joined by spaces."""
    groups = F.array(F.struct(F.lit(0).alias("at"), words.alias("kept")))
    for _ in range(left_out):  # leave words out from left to right, so that no group comes twice
        groups = F.flatten(F.transform(groups, lambda group: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(group["kept"]) - 1), lambda i: i >= group["at"]),
            lambda i: F.struct(i.alias("at"), F.concat(F.slice(group["kept"], 1, i), F.slice(
                group["kept"], i + 2, F.size(group["kept"]))).alias("kept")))))
    return F.transform(groups, lambda group: F.array_join(group["kept"], " "))


def _meeting_keys(ordered: DataFrame, num: int, den: int) -> DataFrame:
    """``title, n, partner, key``: where near copies meet, from titles' words, rarest first.

    ``partner`` is the size of the other title.  Long titles have too many partner sizes
    and word groups, so they meet on pairs of words whatever the size (``partner``
    NULL), as do short ones that could be like a long one.
    """
    sized = ordered.withColumn("n", F.size("_order"))
    n, fewest = F.col("n"), F.ceil(F.col("n") * num / den).cast("int")
    short = sized.filter(n <= SHORT_TITLE).withColumn("partner", F.explode(F.sequence(
        fewest, F.least(F.floor(n * den / num).cast("int"), F.lit(SHORT_TITLE)))))
    long = sized.filter(n * den > SHORT_TITLE * num).withColumn("partner", F.lit(None).cast("int"))
    shared = F.coalesce(F.ceil((n + F.col("partner")) * num / (num + den)).cast("int"), fewest)
    size = F.when(F.col("partner").isNull(), F.lit(LONG_GROUP)).otherwise(F.least(shared, F.lit(SHORT_GROUP)))
    # A column of its own, because the word groups refer to it many times.
    rare = short.unionByName(long).select("title", "n", "partner", (n - shared).alias("_other"),
                                          F.slice("_order", 1, n - shared + size).alias("_rare"))
    most = SHORT_TITLE - SHORT_TITLE * num // den
    groups = F.when(F.col("partner").isNull(), _word_pairs(F.col("_rare"))).otherwise(F.coalesce(*[
        F.when(F.col("_other") == k, _all_but(F.col("_rare"), k)) for k in range(most + 1)]))
    return rare.select("title", "n", "partner", F.explode(groups).alias("key"))


def word_frequencies(nodes: DataFrame) -> DataFrame:
    """``word, df``: in how many titles each word occurs."""
    return nodes.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def meeting_keys(nodes: DataFrame, frequencies: DataFrame, threshold: float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """``title, n, partner, key`` of titles, for :func:`near_pairs`.

    ``frequencies`` orders words from rare to common; words that it lacks count as rarest.
    Titles can only meet when their keys were made with the same frequencies.
    """
    t = _fraction(threshold)
    per_word = nodes.select("title", F.explode("words").alias("word")).join(frequencies, "word", "left")
    ordered = per_word.groupBy("title").agg(F.transform(F.array_sort(F.collect_list(
        F.struct(F.coalesce("df", F.lit(0)).alias("df"), "word"))), lambda x: x["word"]).alias("_order"))
    return _meeting_keys(ordered, t.numerator, t.denominator)


def near_pairs(smaller: DataFrame, larger: DataFrame, threshold: float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """Near copies of which the title with fewer words has keys in ``smaller``, the other in ``larger``.

    Only titles travel to the join: their word sets are read from them again, and pairs
    that met on several keys are merged once the exact check has left few.
    """
    t = _fraction(threshold)
    num, den = t.numerator, t.denominator
    # The smaller title of a pair names the sizes in the order in which the larger one expects them.
    size, partner = F.col("n"), F.coalesce("partner", F.lit(0))
    small = smaller.filter((partner == 0) | (size <= partner)).select(
        "key", F.when(partner > 0, size).otherwise(0).alias("less"), partner.alias("more"), F.col("title").alias("_a"))
    large = larger.filter((partner == 0) | (size >= partner)).select(
        "key", partner.alias("less"), F.when(partner > 0, size).otherwise(0).alias("more"), F.col("title").alias("_b"))
    met = small.join(large, ["key", "less", "more"]).filter(F.col("_a") != F.col("_b"))
    a, b = F.split("_a", " "), F.split("_b", " ")
    inter, union = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return met.filter(inter * den >= union * num).select(
        F.least("_a", "_b").alias("title_a"), F.greatest("_a", "_b").alias("title_b"),
        (inter.cast("double") / union.cast("double")).alias("similarity")).distinct()


def near_duplicate_titles(raw: DataFrame, threshold: float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """Every pair of different normal forms ``title_a < title_b`` with similarity >= threshold."""
    nodes = title_nodes(raw)
    keys = meeting_keys(nodes, word_frequencies(nodes), threshold)
    return near_pairs(keys, keys, threshold)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``node`` of ``nodes`` with the smallest node of its component.

    ``edges`` has ``src`` and ``dst``; a node without edges is its own component.
    """
    labels = component_labels(edges)
    return nodes.join(labels, "node", "left") \
        .select("node", F.coalesce(F.col("label"), F.col("node")).alias("label"))


def story_clusters(raw: DataFrame, threshold: float | Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """Every normal form with its story: the smallest normal form of its near-copy component."""
    nodes = title_nodes(raw).select(F.col("title").alias("node"))
    pairs = near_duplicate_titles(raw, threshold).select(F.col("title_a").alias("src"),
                                                         F.col("title_b").alias("dst"))
    labelled = connected_components(nodes, pairs)
    return labelled.select(F.col("node").alias("title"), F.col("label").alias("story"))
