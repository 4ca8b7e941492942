"""Lexicon sentiment scoring of headline titles as a Spark job.

The score of a title is a compound polarity in [-1, 1] following the rule-based
method of Hutto and Gilbert (ICWSM 2014), driven by a lexicon table of
``(token, valence)`` rows:

1. A title's words are maximal runs of ASCII letters, digits and apostrophes; each
   word's lower-case form is looked up in the lexicon.
2. A word written in capitals (a letter and no lower-case letter) in a title that
   also has lower-case letters gains ``caps_boost`` in magnitude.
3. A booster 1, 2 or 3 words earlier adds ``booster`` x (1, 0.95, 0.9) in
   magnitude; a dampener takes the same amount away.
4. Each negator among the three preceding words multiplies by ``negation``.
5. Words before the first "but" count half, words after it one and a half times.
6. Word contributions are summed as integer millionths, so the sum does not depend
   on how rows are partitioned; each '!' (at most four) adds ``exclamation`` in the
   direction of the sum.
7. The sum s becomes ``s / sqrt(s*s + alpha)``, rounded half-up to 4 decimals.  A
   title without lexicon words scores 0.0.

With ``longest_entry`` above 1, lexicon entries may consist of several words.  From left to
right, the longest entry that fits is taken and counts as one word.

Titles are tokenised with array functions, so the context of every word (its three
predecessors, its side of "but") is computed inside one row without sorting.  Only
the lexicon lookup needs a join, and the lexicon side is broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.functions.text import words


@dataclass(frozen=True)
class ScoringRules:
    """Word lists and constants of the scorer; defaults follow the published method."""

    boosters: tuple[str, ...] = ("very", "really", "extremely", "hugely", "highly")
    dampeners: tuple[str, ...] = ("slightly", "somewhat", "barely")
    negators: tuple[str, ...] = ("not", "no", "never", "without")
    negator_suffix: str = "n't"
    contrast: str = "but"
    caps_boost: float = 0.733
    booster: float = 0.293
    distance_factors: tuple[float, float, float] = (1.0, 0.95, 0.9)
    negation: float = -0.74
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    alpha: float = 15.0
    longest_entry: int = 1


DEFAULT_RULES = ScoringRules()


def sentiment_label(score: Column) -> Column:
    """positive at >= 0.05, negative at <= -0.05, else neutral; NULL stays NULL."""
    s = score.cast("double")
    return (F.when(s >= 0.05, F.lit("positive"))
            .when(s <= -0.05, F.lit("negative"))
            .when(s.isNotNull(), F.lit("neutral")))


def _shifted(arr: Column, by: int, fill: Column) -> Column:
    """``arr`` moved ``by`` places to the right, the first places holding ``fill``."""
    n = F.size(arr)
    pad = F.array_repeat(fill, by)
    return F.slice(F.concat(pad, arr), 1, n)


def word_groups(tokens: Column, sizes: range) -> Column:
    """Every run of ``sizes`` neighbouring words as ``(start, size, entry)``, the entry in lower case."""
    return F.flatten(F.array(*[
        F.transform(F.filter(F.sequence(F.lit(0), F.size(tokens)), lambda i: i + n <= F.size(tokens)),
                    lambda i: F.struct(i.alias("start"), F.lit(n).alias("size"),
                                       F.lower(F.array_join(F.slice(tokens, i + 1, n), " ")).alias("entry")))
        for n in sizes]))


def _join_entries(titles: DataFrame, lexicon: DataFrame, title_col: str, longest: int) -> DataFrame:
    """Make each entry of several words in ``_toks`` one word, the longest first from left to right."""
    groups = titles.select(title_col, "_toks").distinct() \
        .select(title_col, "_toks", F.explode(word_groups(F.col("_toks"), range(1, longest + 1))).alias("_g"))
    found = groups.join(lexicon.select(F.col("token").alias("_entry")), F.col("_g.entry") == F.col("_entry")) \
        .groupBy(title_col, "_toks").agg(F.array_sort(F.collect_list(
            F.struct(F.col("_g.start").alias("start"), (-F.col("_g.size")).alias("less")))).alias("_found"))
    # An entry is taken when it starts behind the last one taken.
    taken = F.aggregate("_found", F.expr("array(struct(0 AS start, 0 AS less))"), lambda done, x: F.when(
        x["start"] >= F.element_at(done, -1)["start"] - F.element_at(done, -1)["less"], F.concat(done, F.array(x)))
        .otherwise(done))
    spans = found.select(F.col(title_col).alias("_title"), F.filter(taken, lambda x: x["less"] < -1).alias("_spans")) \
        .filter(F.size("_spans") > 0)

    def word(token: Column, i: Column) -> Column:
        span = F.get(F.filter("_spans", lambda x: (x["start"] <= i) & (i < x["start"] - x["less"])), F.lit(0))
        return F.when(span.isNull(), token).when(span["start"] == i, F.array_join(F.slice("_toks", i + 1, -span["less"]), " "))

    merged = F.filter(F.transform("_toks", word), lambda w: w.isNotNull())
    return titles.join(spans, F.col(title_col) == F.col("_title"), "left") \
        .withColumn("_toks", F.when(F.col("_spans").isNull(), F.col("_toks")).otherwise(merged)).drop("_title", "_spans")


def _word_context(titles: DataFrame, title_col: str, rules: ScoringRules) -> DataFrame:
    """Add ``_ctx``: one struct per word of ``_toks`` with its lower form and the multipliers around it.

    The context of word i (the three words before it, its side of "but") comes from
    copies of the per-word flag arrays shifted by 1, 2 and 3 places and zipped
    together, so building it is linear in the number of words.  The word arrays are
    computed in their own projections so each is evaluated once per title.
    """
    title = F.col(title_col)
    step = titles.withColumn("_mixed", title.rlike(r"\p{Ll}"))
    step = step.withColumn("_low", F.transform("_toks", lambda t: F.lower(t)))
    step = step.withColumn("_boost", F.transform("_low", lambda w: F.when(
        w.isin(list(rules.boosters)), F.lit(1.0)).when(w.isin(list(rules.dampeners)), F.lit(-1.0))
        .otherwise(F.lit(0.0)))) \
        .withColumn("_neg", F.transform("_low", lambda w: F.when(
            w.isin(list(rules.negators)) | w.endswith(rules.negator_suffix), F.lit(1)).otherwise(F.lit(0)))) \
        .withColumn("_but", F.array_position("_low", rules.contrast))  # 1-based; 0 when absent
    n = F.size("_toks")
    zipped = F.arrays_zip(
        F.col("_toks").alias("tok"), F.col("_low").alias("word"),
        _shifted(F.col("_boost"), 1, F.lit(0.0)).alias("b1"),
        _shifted(F.col("_boost"), 2, F.lit(0.0)).alias("b2"),
        _shifted(F.col("_boost"), 3, F.lit(0.0)).alias("b3"),
        _shifted(F.col("_neg"), 1, F.lit(0)).alias("n1"),
        _shifted(F.col("_neg"), 2, F.lit(0)).alias("n2"),
        _shifted(F.col("_neg"), 3, F.lit(0)).alias("n3"),
        F.array_repeat(F.col("_but"), n).alias("but"),
        F.array_repeat(F.col("_mixed"), n).alias("mixed"))
    f1, f2, f3 = rules.distance_factors

    def context(z: Column, i: Column) -> Column:
        boost = z["b1"] * F.lit(f1) + z["b2"] * F.lit(f2) + z["b3"] * F.lit(f3)
        negs = z["n1"] + z["n2"] + z["n3"]
        tok = z["tok"]
        caps = tok.rlike("[A-Za-z]") & ~tok.rlike("[a-z]") & z["mixed"]
        but_at = z["but"]
        side = (F.when(but_at == 0, F.lit(1.0))
                .when(i + 1 < but_at, F.lit(rules.before_contrast))
                .when(i + 1 > but_at, F.lit(rules.after_contrast))
                .otherwise(F.lit(1.0)))
        return F.struct(z["word"].alias("word"), caps.alias("caps"), boost.alias("boost"),
                        negs.alias("negs"), side.alias("side"))

    return step.withColumn("_ctx", F.transform(zipped, context)) \
        .drop("_toks", "_mixed", "_low", "_boost", "_neg", "_but")


def _contribution(valence: Column, ctx: Column, rules: ScoringRules) -> Column:
    """Signed contribution of one lexicon word, in integer millionths."""
    sign = F.signum(valence)
    v = valence + F.when(ctx["caps"], F.lit(rules.caps_boost) * sign).otherwise(F.lit(0.0))
    v = v + ctx["boost"] * F.lit(rules.booster) * sign
    v = v * F.pow(F.lit(rules.negation), ctx["negs"].cast("double"))
    v = v * ctx["side"]
    return F.round(v * F.lit(1_000_000.0)).cast("long")


def score_titles(titles: DataFrame, lexicon: DataFrame, title_col: str = "title",
                 rules: ScoringRules = DEFAULT_RULES, keys: tuple[str, ...] | None = None) -> DataFrame:
    """Score every row of ``titles``, one output row per distinct ``keys``.

    ``keys`` (default: the title column) must identify rows.  Returns the keys with
    ``sentiment_score FLOAT`` and ``sentiment_label``; NULL, empty and white-space
    titles score 0.0.  Tokens are exploded, joined to the broadcast lexicon and
    summed per key; when the input is already hash-partitioned by the keys (after
    the distinct step that produced it), no further shuffle is planned.
    """
    keys = tuple(keys) if keys else (title_col,)
    lex = lexicon.select(F.col("token").alias("_token"), F.col("valence").cast("double").alias("_valence"))
    title = F.col(title_col)
    bangs = F.least(F.coalesce(F.length(title) - F.length(F.replace(title, F.lit("!"), F.lit(""))),
                               F.lit(0)), F.lit(rules.max_exclamations))
    base = titles.select(*{k: F.col(k) for k in (*keys, title_col)}.values()).withColumn("_toks", words(title))
    if rules.longest_entry > 1:
        base = _join_entries(base, lexicon, title_col, rules.longest_entry)
    exploded = _word_context(base, title_col, rules).select(
        *keys, bangs.alias("_bangs"), F.explode_outer("_ctx").alias("_ctx"))
    hits = exploded.join(lex, F.col("_ctx")["word"] == F.col("_token"), "left")
    summed = hits.groupBy(*keys).agg(
        F.sum(F.when(F.col("_valence").isNotNull(),
                     _contribution(F.col("_valence"), F.col("_ctx"), rules))).alias("_micro"),
        F.count("_valence").alias("_hits"),
        F.max("_bangs").alias("_bangs"))
    s = F.col("_micro").cast("double") / F.lit(1_000_000.0)
    emphasis = F.col("_bangs").cast("double") * F.lit(rules.exclamation)
    s = (F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s))
    compound = F.round(s / F.sqrt(s * s + F.lit(rules.alpha)), 4)
    score = F.when(F.col("_hits") > 0, compound).otherwise(F.lit(0.0)).cast("float")
    return summed.select(*keys, score.alias("sentiment_score")) \
        .withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))


def distinct_title_scores(rows: DataFrame, lexicon: DataFrame, title_col: str = "title",
                          rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Scores of the distinct non-NULL titles found in ``rows``."""
    titles = rows.select(title_col).filter(F.col(title_col).isNotNull()).distinct()
    return score_titles(titles, lexicon, title_col, rules)


def attach_scores(rows: DataFrame, lexicon: DataFrame, title_col: str = "title",
                  rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add ``sentiment_score`` and ``sentiment_label`` to every row of ``rows``.

    ``rows`` must not contain duplicate rows.  Each row is scored from its own title
    (so equal titles get equal scores) and the token sums are grouped by all of the
    row's columns.  When ``rows`` comes from a distinct step, its hash partitioning
    already satisfies that grouping, so scoring adds no shuffle, and a story landed
    thousands of times never gathers in one partition.  Keep ``rows`` narrow: its
    columns travel with every word.  A NULL title scores 0.0, neutral.
    """
    return score_titles(rows, lexicon, title_col, rules, keys=tuple(rows.columns))
