"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def distinct_rows(df: DataFrame, keys: Sequence[str] = ("batch_id", "pos")) -> DataFrame:
    """One row per key, for tables where rows with equal ``keys`` are identical copies.

    A run landed twice repeats its rows exactly, so removing exact duplicates of the
    projected columns keeps one row per key.  ``distinct`` is planned as a hash
    aggregate with a map-side partial step, so copies merge before the shuffle and
    no sort is needed.  Project to the columns you need before calling it.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the projection")
    return df.distinct()


def rounded_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even (3.125 gives 3.12)."""
    return F.bround(col.cast("double"), digits)


def net_index(positive: Column, negative: Column, total: Column) -> Column:
    """Net share of positive over negative, in percent, at 2 decimals (ties to even).

    NULL when ``total`` is 0; callers decide what an empty group shows.
    """
    ratio = F.try_divide((positive - negative).cast("double"), total.cast("double"))
    return rounded_half_even(ratio * F.lit(100.0), 2)


def index_label(isi: Column) -> Column:
    """Bullish above 5, Bearish below -5, else Neutral, judged on the rounded index."""
    return (F.when(isi > 5, F.lit("Bullish"))
            .when(isi < -5, F.lit("Bearish"))
            .otherwise(F.lit("Neutral")))


def choose_sectors(df: DataFrame, sectors: Sequence[str] | None, col: str = "sector") -> DataFrame:
    """Keep the rows of the chosen sectors.

    ``None`` chooses every sector except the exact value 'Other'.  An empty choice
    is a usage error, not an empty report.
    """
    if sectors is None:
        return df.filter(F.col(col) != "Other")
    sectors = list(sectors)
    if not sectors:
        raise ValueError("choose at least one sector")
    return df.filter(F.col(col).isin(sectors))
