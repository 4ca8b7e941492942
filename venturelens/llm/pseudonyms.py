"""Format-preserving pseudonyms for personal data in texts.

Card, phone and social security numbers, IPv4 addresses, dates and e-mail names are found
by pattern, validated, and replaced by a keyed permutation within their own format: digits
stay digits, separators stay in place, card numbers keep a right check digit, dates stay
dates.  The permutation is a Feistel network whose round function is a keyed SHA-256, so
it is one to one: equal values get equal pseudonyms in every document and stay linked,
different values stay different, and without the key nobody can go back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venturelens.llm.text import let

ROUNDS = 4  # each changes both halves
EMAIL = r"(?<![\w.%+@-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
NUMBERS = {
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "date": r"(?<![\w/-])(?<!\d\.)(?:\d{4}-\d{1,2}-\d{1,2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4}"
            r"|\d{1,2}-\d{1,2}-\d{4})(?![\w/-]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,3}(?!\w)",
    # Area code and number, with or without a leading 1.
    "national": r"(?<![\w+-])(?<!\d[. ])(?:1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}"
                r"|[2-9]\d\d [2-9]\d\d[ -]\d{4})(?![\w-]|[. ]\d)",
    # Numbers dialled with a leading 0.
    "trunk": r"(?<![\w+.-])(?<!\d )(?:\(0[1-9]\d{0,4}\)|0[1-9]\d{0,4})(?:[ /-]\d{2,8}){1,4}(?![\w-]|[. ]\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
ANY = "|".join([EMAIL, *NUMBERS.values()])
# Country calling codes: those of one digit, those of two, and three digits for all others.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# The Gregorian calendar repeats after 146,097 days, which is 189 times 773.  Dates stay within
# their 400 years, counted from the start; only years 200 to 9799 have all of theirs.
CYCLE_START, DAY_RADICES, CYCLES = "1800-01-01", (189, 773), (-4, 19)


def _digest(*parts: Column | str) -> Column:
    """Keyed hash of the parts as 64 hex digits."""
    return F.sha2(F.concat_ws("|", *[p.cast("string") if isinstance(p, Column) else F.lit(p) for p in parts]), 256)


def _feistel(left: Column, right: Column, mix: Callable[[Column, Column, Column, int], Column]) -> Column:
    """Rounds that change each half by ``mix(half, other half, round, side)``; a struct ``l, r``."""
    def step(state: Column, i: Column) -> Column:
        return let(mix(state["l"], state["r"], 2 * i, 0), lambda l: F.struct(
            l.alias("l"), mix(state["r"], l, 2 * i + 1, 1).alias("r")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")), step)


def permute_text(value: Column, key: Column, kind: str) -> Column:
    """Permute letters among letters of their case and digits among digits; the rest stays."""
    def shift(half: Column, other: Column, i: Column, side: int) -> Column:
        # A half longer than the hash is moved by the hash again from its start.
        def moved(moves: Column) -> Column:
            def turn(c: Column, at: Column) -> Column:
                by = F.conv(F.substring(moves, (at % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")
                return F.coalesce(*[F.when(c.between(low, high), F.char((F.ascii(c) - ord(low) + by) % size + ord(low)))
                                    for low, high, size in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26))], c)

            return F.array_join(F.transform(F.split(half, ""), turn), "")

        return let(_digest(key, kind, i, other), moved)

    middle = F.floor(F.length(value) / 2).cast("int")
    done = _feistel(F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value)), shift)
    return let(done, lambda d: F.concat(d["l"], d["r"]))


def permute_number(high: Column, low: Column, radices: tuple[int, int], key: Column, kind: str) -> Column:
    """Permute a number given as two digits of unlike radices; a struct ``l, r``."""
    def add(half: Column, other: Column, i: Column, side: int) -> Column:
        return (half + F.conv(F.substring(_digest(key, kind, i, other), 1, 12), 16, 10).cast("long")) % radices[side]

    return _feistel(high.cast("long"), low.cast("long"), add)


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string whose last digit counts double (1) or single (0)."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1 - doubled, F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int")))
        .otherwise(c.cast("int"))), F.lit(0), lambda a, b: a + b)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refill(value: Column, digits: Column) -> Column:
    """Put other digits into the places of a value's own, so that separators don't matter."""
    return let(digits, lambda new: F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(
        F.substring(value, i, F.lit(1)).between("0", "9"),
        F.substring(new, F.length(digits_of(F.substring(value, F.lit(1), i))), F.lit(1)))
        .otherwise(F.substring(value, i, F.lit(1)))), ""))


def _card(found: Column, key: Column) -> Column:
    digits = digits_of(found)
    new = let(permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card"), lambda body: F.concat(
        body, ((10 - luhn_sum(body, doubled=1) % 10) % 10).cast("string")))
    return F.when(luhn_sum(digits, doubled=0) % 10 == 0, refill(found, new))


def _ip(found: Column, key: Column) -> Column:
    part = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    new = permute_number(F.get(part, F.lit(0)) * 256 + F.get(part, F.lit(1)),
                         F.get(part, F.lit(2)) * 256 + F.get(part, F.lit(3)), (65536, 65536), key, "ip")
    return F.when(F.array_max(part) <= 255, let(new, lambda n: F.concat_ws(".", *[o.cast("string") for o in (
        F.floor(n["l"] / 256), n["l"] % 256, F.floor(n["r"] / 256), n["r"] % 256)])))


def _date(found: Column, key: Column) -> Column:
    def within(layout: str) -> Column:
        start = F.lit(CYCLE_START).cast("date")
        days = F.date_diff(F.try_to_timestamp(found, F.lit(layout)).cast("date"), start)
        size, cycle = DAY_RADICES[1], DAY_RADICES[0] * DAY_RADICES[1]
        day, era = F.pmod(days, F.lit(cycle)), F.floor(days / cycle)
        new = permute_number(F.floor(day / size), day % size, DAY_RADICES, key, "date")
        # Only dates of full length have leading zeros.
        changed = let(new, lambda n: let(F.date_add(start, (era * cycle + n["l"] * size + n["r"]).cast("int")), lambda date: F.when(
            F.length(found) == 10, F.date_format(date, layout.replace("M", "MM").replace("d", "dd")))
            .otherwise(F.date_format(date, layout))))
        return F.when(era.between(*CYCLES), changed)

    # The first number is the month, with dots the day, unless only the other fits there.
    return F.when(found.rlike(r"^\d{4}-"), within("yyyy-M-d")).when(found.rlike(r"^\d{4}/"), within("yyyy/M/d")) \
        .when(found.contains("."), F.coalesce(within("d.M.yyyy"), within("M.d.yyyy"))) \
        .when(found.contains("-"), F.coalesce(within("M-d-yyyy"), within("d-M-yyyy"))) \
        .otherwise(F.coalesce(within("M/d/yyyy"), within("d/M/yyyy")))


def pseudonym(found: Column, key: Column) -> Column:
    """Pseudonym of one found value, or the value itself when it isn't valid."""
    def is_(kind: str) -> Column:
        return found.rlike(f"^(?:{NUMBERS[kind]})$")

    def after(prefix: str, kind: str) -> Column:
        head = F.regexp_extract(found, prefix, 0)
        rest = F.substring(found, F.length(head) + 1, F.length(found))
        return F.concat(head, refill(rest, permute_text(digits_of(rest), key, kind)))

    name = F.substring_index(found, "@", 1)
    area = F.substring(found, 1, 3)
    real = ~area.isin("000", "666") & (area < "900") & (F.substring(found, 5, 2) != "00") & (F.substring(found, 8, 4) != "0000")
    return F.coalesce(
        F.when(found.contains("@"), F.concat(permute_text(name, key, "email"), F.lit("@"), F.substring_index(found, "@", -1)))
        .when(is_("ip"), _ip(found, key)).when(is_("date"), _date(found, key))
        .when(is_("ssn"), F.when(real, permute_text(found, key, "ssn")))
        .when(is_("phone"), after(COUNTRY, "phone"))
        # Without the prefix, so that a number is linked to its international form.
        .when(is_("national"), after(r"^(?:1[ .-])?", "phone"))
        .when(is_("trunk") & F.length(digits_of(found)).between(9, 12), after(r"^\(?0", "phone")).when(is_("card"), _card(found, key)), found)


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text, replaced``.

    ``text`` has every valid value replaced and is otherwise unchanged; ``replaced`` counts
    the values.  NULL and empty texts stay as they are with a count of 0; repeated rows
    give repeated results.  No rows give no rows, and further columns are left out.  ``key``
    must be kept secret and the same for texts to be linked; an empty one is an error.  It
    is read from a table of one row, so that no query plan or event log shows it.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .withColumn("found", F.regexp_extract_all("text", F.lit(ANY), 0)).withColumn("secret", secret)
    changed = rows.withColumn("new", F.transform("found", lambda f: pseudonym(f, F.col("secret"))))
    around = F.split("text", ANY, -1)
    text = F.array_join(F.flatten(F.zip_with(around, "new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    count = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return changed.select("doc_id", F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"),
                          F.when(F.size("found") > 0, count).otherwise(0).alias("replaced"))
