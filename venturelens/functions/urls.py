"""Article URL normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venturelens.functions.text import strip_outer

# scheme "://" authority, at the start of the URL.
_SCHEME_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"


def canonical_url(col: Column) -> Column:
    """One spelling per article URL; NULL for NULL or empty URLs.

    Strips outer white space, drops everything from the first '?' or '#' (tracking
    parameters and fragments), lower-cases scheme and host (paths keep their case),
    and removes one trailing '/'.  Each step is an anchored extraction or plain
    string function, evaluated once per row.
    """
    stripped = strip_outer(col)
    cut = F.regexp_extract(stripped, r"^[^?#]*", 0)
    head = F.regexp_extract(cut, _SCHEME_HOST, 0)
    lowered = F.concat(F.lower(head), F.substring(cut, F.length(head) + 1, F.lit(1 << 30)))
    canon = F.when(lowered.endswith("/"), F.substring(lowered, F.lit(1), F.length(lowered) - 1)) \
        .otherwise(lowered)
    return F.when(stripped.isNotNull() & (stripped != "") & (canon != ""), canon)
