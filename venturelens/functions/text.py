"""String expressions shared by the news jobs.

Everything here returns a ``Column`` built from Spark's JVM-side functions, so it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of titles, names, URLs and amounts, in code-point
# order: the Unicode White_Space characters plus the four information separators
# U+001C-U+001F, the same set Python's str.strip() removes.
OUTER_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0"
               "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# A word: a maximal run of ASCII letters, digits and apostrophes.
WORD_PATTERN = r"[A-Za-z0-9']+"

# One Unicode letter or digit; the boundary test of whole-word matching.
ALNUM_CLASS = r"[\p{L}\p{N}]"


def strip_outer(col: Column | str) -> Column:
    """Remove outer Unicode white space; NULL stays NULL.

    Spark's one-argument ``trim`` removes only the ASCII space, so the full set of
    characters is given to ``btrim``, which works from both ends without a regex.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(OUTER_SPACE))


def words(col: Column | str) -> Column:
    """Array of the words of a string, in order; NULL input gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def lower_words(col: Column | str) -> Column:
    """Words of the lower-cased string."""
    c = F.col(col) if isinstance(col, str) else col
    return words(F.lower(c))


def regex_quote(col: Column) -> Column:
    """Quote a string column for literal use inside a Java regular expression."""
    return F.concat(F.lit(r"\Q"), F.replace(col, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def whole_word_pattern(col: Column) -> Column:
    """Regex matching the literal value with no Unicode letter or digit on either side."""
    return F.concat(
        F.lit(f"(?U)(?<!{ALNUM_CLASS})"), regex_quote(col), F.lit(f"(?!{ALNUM_CLASS})")
    )
