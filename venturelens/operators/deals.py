"""Funding deals read from headlines such as 'Acme raises $12.5M in Series A'.

Everything is found by its position after the headline's first deal verb: the company stands
before it, the amount and the stage after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.functions.text import ALNUM_CLASS, strip_outer
from venturelens.functions.times import publication_time
from venturelens.operators.common import distinct_rows
from venturelens.operators.companies import known_funding

DEAL_VERBS = ("raises", "raised", "closes", "closed", "secures", "secured")
UNITS = {"k": 10 ** 3, "thousand": 10 ** 3, "m": 10 ** 6, "million": 10 ** 6, "b": 10 ** 9, "billion": 10 ** 9}
UNSTATED = "Unstated"


def _whole(words: str) -> str:
    """Pattern for words with no letter or digit next to them."""
    return f"(?<!{ALNUM_CLASS})({words})(?!{ALNUM_CLASS})"


def deal_of(title: Column) -> Column:
    """Struct ``(name, stage, amount_usd)`` of a headline; a part that is missing is NULL.

    A headline without a deal verb has no name.  The amount is in whole dollars, halves up.
    """
    low = F.lower(title)
    before = F.regexp_extract(low, f"(?s)\\A(.*?){_whole('|'.join(DEAL_VERBS))}", 1)
    after = F.regexp_extract(low, f"(?s){_whole('|'.join(DEAL_VERBS))}(.*)", 2)
    name = strip_outer(F.regexp_extract(before, r"[^:—]*\z", 0))
    money = rf"\$([0-9]{{1,6}}(?:\.[0-9]+)?) ?({'|'.join(UNITS)})(?!{ALNUM_CLASS})"
    unit = F.regexp_extract(after, money, 2)
    factor = F.coalesce(*[F.when(unit == u, F.lit(f)) for u, f in UNITS.items()]).cast("decimal(11,0)")
    amount = F.round(F.regexp_extract(after, money, 1).try_cast("decimal(26,14)") * factor).cast("long")
    stage = F.initcap(F.regexp_extract(after, _whole("seed|series [a-d]"), 1))
    return F.struct(F.when(name != "", name).alias("name"),
                    F.when(stage == "", UNSTATED).otherwise(stage).alias("stage"), amount.alias("amount_usd"))


def deal_headlines(raw: DataFrame) -> DataFrame:
    """``batch_id, pos, name, stage, amount_usd, published_ts`` of every landed headline with a deal."""
    found = raw.select("batch_id", "pos", deal_of(F.col("title")).alias("deal"),
                       publication_time(F.col("published_at"))["published_ts"].alias("published_ts")) \
        .filter("deal.name IS NOT NULL AND deal.amount_usd IS NOT NULL")
    return distinct_rows(found.select("batch_id", "pos", "deal.*", "published_ts"))


def reported_deals(raw: DataFrame, funding: DataFrame) -> DataFrame:
    """One row per reported deal: its headlines, when it was first published, and the funding on record.

    Deals are the same when name, stage and amount are.  ``known_funding`` is 0.0 for
    companies without any.
    """
    deals = deal_headlines(raw).groupBy("name", "stage", "amount_usd").agg(
        F.count(F.lit(1)).alias("headlines"), F.min("published_ts").alias("first_reported"))
    return deals.join(known_funding(funding), "name", "left").select(
        "name", "stage", "amount_usd", "headlines", "first_reported",
        F.coalesce("total_funding", F.lit(0.0)).alias("known_funding"))
