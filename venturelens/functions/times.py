"""Time parsing and formatting that does not depend on the session time zone.

Feed times arrive as text in mixed formats.  Each accepted form is first matched by
a strict regular expression, then parsed by ``try_to_timestamp`` with a pattern that
includes the zone ('Z', a numeric offset, or GMT), so the instant never depends on
``spark.sql.session.timeZone``.  Spark's parser resolves dates strictly, so an
impossible date such as 30 February gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venturelens.functions.text import strip_outer

# ISO-8601: date 'T' time, optional 1-9 digit fraction, then 'Z' or +HH:mm / -HH:mm.
ISO_8601 = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
            r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z")
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# RFC 1123 as news feeds send it, always in GMT, with English day and month names.
RFC_1123 = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{2} "
            r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (?!0000)[0-9]{4} "
            r"[0-9]{2}:[0-9]{2}:[0-9]{2} GMT\z")
# The day name is dropped before parsing: it is checked by the pattern above but
# not against the date.
RFC_PATTERN = "dd MMM yyyy HH:mm:ss z"

_MICROS_PER_DAY = 86_400_000_000


def parse_iso_instant(col: Column) -> Column:
    """ISO-8601 text with 'Z' or a numeric offset as an instant; NULL if unreadable.

    Fractions beyond microseconds are truncated.  The text is not stripped.
    """
    return F.when(col.rlike(ISO_8601), F.try_to_timestamp(col, F.lit(ISO_PATTERN)))


def parse_rfc1123_instant(col: Column) -> Column:
    """RFC 1123 text ('Tue, 02 Jan 2024 10:00:00 GMT') as an instant; NULL if unreadable."""
    return F.when(col.rlike(RFC_1123),
                  F.try_to_timestamp(F.substring(col, 6, 1000), F.lit(RFC_PATTERN)))


def publication_time(col: Column) -> Column:
    """Struct ``(published_ts, status)`` for a feed publication time.

    The text is stripped of outer white space, then read as ISO-8601 or RFC 1123.
    status is 'missing' for NULL or empty text, 'invalid' for text in neither form
    or naming an impossible date, else 'ok'; published_ts is NULL unless ok.
    """
    text = strip_outer(col)
    ts = F.coalesce(parse_iso_instant(text), parse_rfc1123_instant(text))
    status = (F.when(text.isNull() | (text == ""), F.lit("missing"))
              .when(ts.isNull(), F.lit("invalid"))
              .otherwise(F.lit("ok")))
    return F.struct(ts.alias("published_ts"), status.alias("status"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _utc_text(ts: Column, between: str) -> Column:
    """Instant as UTC wall-clock text to the second, without passing through the session zone."""
    second = F.floor(F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000))
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.concat(utc_date(ts).cast("string"), F.lit(between), clock)


def utc_seconds(ts: Column) -> Column:
    """Instant as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return _utc_text(ts, " ")


def iso_utc_micros(ts: Column) -> Column:
    """Instant as ``yyyy-MM-dd'T'HH:mm:ss.SSSSSS+00:00``, the ingest time stamp."""
    micros = F.format_string(".%06d+00:00", F.pmod(F.unix_micros(ts), F.lit(1_000_000)))
    return F.concat(_utc_text(ts, "T"), micros)


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two instants in hours, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3_600_000_000.0)
