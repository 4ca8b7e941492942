"""Typing raw funding export lines into the funding table the reports read.

Exports arrive as text: amounts padded, with '$' and thousands separators or
placeholders such as '-' and 'n/a'; years as '2009.0'; dates in several layouts.
Every value is validated with a strict pattern before it is cast, and values that
are present but do not parse are reported per line and column for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.functions.sectors import broad_sector_of
from venturelens.functions.text import strip_outer

AMOUNT_COLUMNS = ("funding_total_usd", "seed", "round_a", "round_b", "round_c", "round_d")
# Date layouts accepted for founded_at, with their validating patterns.
DATE_LAYOUTS = ((r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
                (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
                (r"^[0-9]{4}-[0-9]{2}\z", "yyyy-MM"))


def _present(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def _amount_text(col: str) -> Column:
    stripped = strip_outer(F.col(col))
    return F.regexp_replace(F.regexp_replace(stripped, r"^\$", ""), ",", "")


def parse_amount(col: str) -> Column:
    """Digits with an optional decimal part, after removing a leading '$' and all ','."""
    text = _amount_text(col)
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def _year_from_text(col: str) -> Column:
    text = strip_outer(F.col(col))
    return F.when(text.rlike(r"^[0-9]+(\.0)?\z"), F.regexp_replace(text, r"\.0\z", "").try_cast("int"))


def _founded_date(col: str) -> Column:
    text = strip_outer(F.col(col))
    parsed = None
    for check, layout in DATE_LAYOUTS:
        candidate = F.when(text.rlike(check), F.try_to_date(text, layout))
        parsed = candidate if parsed is None else F.coalesce(parsed, candidate)
    return parsed


def _typed_columns() -> list[Column]:
    """The typed values of an export line.

    The sector is the broad sector of the stripped market text (NULL market, NULL
    sector); the country is upper-cased; founded_year falls back to the year of
    founded_at.
    """
    name = strip_outer(F.col("name"))
    country = F.upper(strip_outer(F.col("country_code")))
    market = strip_outer(F.col("market"))
    year = F.coalesce(_year_from_text("founded_year"), F.year(_founded_date("founded_at")))
    return [
        F.when(name != "", name).alias("name"),
        F.when(_present(market), broad_sector_of(market)).alias("sector"),
        F.when(country != "", country).alias("country_code"),
        parse_amount("funding_total_usd").alias("funding_total_usd"),
        year.cast("int").alias("founded_year"),
        *[parse_amount(c).alias(c) for c in AMOUNT_COLUMNS[1:]]]


def load_funding_csv(raw: DataFrame) -> DataFrame:
    """One typed funding row per export line; repeated lines are kept."""
    return raw.select("line_no", *_typed_columns())


def company_key() -> Column:
    """What identifies a company: its permalink without case and padding, NULL when empty."""
    permalink = F.lower(strip_outer(F.col("permalink")))
    return F.when(permalink != "", permalink)


# What is known of a company beside its permalink.
COMPANY_COLUMNS = ("name", "sector", "country_code", "status", "funding_total_usd", "founded_year", *AMOUNT_COLUMNS[1:])


def company_values(raw: DataFrame) -> DataFrame:
    """One row per company with the last value of each column and the line that it came from.

    Such rows can be merged with those of other lines by :func:`merge_companies`.  Lines
    without a permalink belong to no company and are left out.
    """
    status = F.lower(strip_outer(F.col("status")))
    typed = raw.select(company_key().alias("permalink"), "line_no", F.when(status != "", status).alias("status"),
                       *_typed_columns()).filter(F.col("permalink").isNotNull())
    # Lines that lack a value are NULL in the comparison, which skips them.
    return typed.groupBy("permalink").agg(F.count(F.lit(1)).alias("lines"), *[
        F.max(F.when(F.col(c).isNotNull(), F.struct("line_no", F.col(c).alias("value")))).alias(c)
        for c in COMPANY_COLUMNS])


def merge_companies(values: DataFrame) -> DataFrame:
    """Merge rows of :func:`company_values` over different lines into one per company."""
    return values.groupBy("permalink").agg(F.sum("lines").alias("lines"), *[F.max(c).alias(c) for c in COMPANY_COLUMNS])


def company_records(values: DataFrame) -> DataFrame:
    """One typed record per company."""
    return values.select("permalink", "lines", *[F.col(f"{c}.value").alias(c) for c in COMPANY_COLUMNS])


def consolidate_companies(raw: DataFrame) -> DataFrame:
    """One typed record per company, each column from the company's last line that has it."""
    return company_records(company_values(raw))


def funding_csv_rejects(raw: DataFrame) -> DataFrame:
    """(line_no, column, value) for every present amount or date that does not parse."""
    checks = []
    for c in AMOUNT_COLUMNS:
        bad = _present(strip_outer(F.col(c))) & parse_amount(c).isNull()
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))))
    year_text = strip_outer(F.col("founded_year"))
    checks.append(F.when(_present(year_text) & _year_from_text("founded_year").isNull(),
                         F.struct(F.lit("founded_year").alias("column"), F.col("founded_year").alias("value"))))
    date_text = strip_outer(F.col("founded_at"))
    checks.append(F.when(_present(date_text) & _founded_date("founded_at").isNull(),
                         F.struct(F.lit("founded_at").alias("column"), F.col("founded_at").alias("value"))))
    found = raw.select("line_no", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_r"))
    return found.select("line_no", F.col("_r.column").alias("column"), F.col("_r.value").alias("value"))
