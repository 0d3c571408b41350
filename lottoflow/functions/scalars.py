"""Column expressions used across the jobs. All are built-in Spark expressions (JVM side, codegen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk level names for levels 0-3: normal, mild, moderate, heavy problem play.
LEVEL_NAMES = ("正常", "轻度沉迷", "中度沉迷", "重度沉迷")
HEAVY = LEVEL_NAMES[3]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seven_digit_draw(c: str | Column) -> Column:
    """True when the draw text is exactly seven ASCII digits (``yyyyNNN``)."""
    c = col_(c)
    return (F.length(c) == 7) & c.rlike("^[0-9]{7}$")


def key_hash(*parts: str | Column) -> Column:
    """Integer value of the first 8 hex digits of the MD5 of the parts joined as text.

    Portable and seedable: the same value is easy to compute in any SQL engine,
    so random-looking choices (labels, splits) are repeatable everywhere.
    """
    text = F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def threshold_level(c: str | Column, cuts: Sequence[float]) -> Column:
    """0 if v <= t1, 1 if v <= t2, 2 if v <= t3, else 3. Null counts as 0.

    Closed on the right, unlike ``Bucketizer``, and equal cuts are allowed.
    """
    v = F.coalesce(col_(c).cast("double"), F.lit(0.0))
    t1, t2, t3 = cuts
    return (F.when(v <= t1, 0).when(v <= t2, 1).when(v <= t3, 2).otherwise(3)).cast("int")


def level_name(c: str | Column) -> Column:
    """Risk level 0-3 to its name; anything else is heavy."""
    c = col_(c)
    return (F.when(c == 0, LEVEL_NAMES[0]).when(c == 1, LEVEL_NAMES[1])
            .when(c == 2, LEVEL_NAMES[2]).otherwise(LEVEL_NAMES[3]))


def level_of_name(c: str | Column) -> Column:
    """Level name to 0-3; null for text that is not a level name."""
    c = col_(c)
    out = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LEVEL_NAMES))):
        out = F.when(c == name, F.lit(i)).otherwise(out)
    return out


def record_id(*keys: str | Column) -> Column:
    """32 lower-case hex digits: MD5 of the keys when given, else a random UUID without dashes."""
    if keys:
        return F.md5(F.concat_ws("\u0001", *[col_(k).cast("string") for k in keys]))
    return F.regexp_replace(F.expr("uuid()"), "-", "")


def parse_utc_seconds(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant; null when malformed or not a real time.

    Independent of the session time zone.
    """
    c = col_(c)
    ok = (F.length(c) == 19) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(ok, parsed)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_(ts), F.current_timezone()))


def utc_text(ts: str | Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text."""
    return F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()), pattern)


def elapsed_ms(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds between two instants, truncated toward zero; null if either is null."""
    diff = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(F.ceil(diff / 1000)).cast("long")


def epoch_ms_of_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text at midnight UTC in epoch milliseconds; 0 when null, blank or not a real date."""
    c = col_(c)
    ok = c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    d = F.try_to_date(c, "yyyy-MM-dd")
    days = F.datediff(d, F.lit("1970-01-01").cast("date")).cast("long")
    return F.coalesce(F.when(ok, days * F.lit(86400000)), F.lit(0)).cast("long")


def argmax_one_hot(c: str | Column) -> Column:
    """Set the first largest slot to 1 and every other slot to 0."""
    a = col_(c)
    pos = F.array_position(a, F.array_max(a))
    return F.transform(a, lambda _x, i: F.when(i + 1 == pos, F.lit(1.0)).otherwise(F.lit(0.0)))


def daypart_slots(c: str | Column) -> Column:
    """One-hot of the hour in the first two characters over [0,8), [8,16), [16,24); all 0 if not an hour."""
    c = col_(c)
    hh = F.substring(c, 1, 2)
    hour = F.when(hh.rlike("^[0-9]{2}$"), hh.cast("int"))
    hour = F.when(hour <= 23, hour)
    return F.array(
        F.when(hour < 8, 1.0).otherwise(0.0),
        F.when((hour >= 8) & (hour < 16), 1.0).otherwise(0.0),
        F.when(hour >= 16, 1.0).otherwise(0.0),
    )


def clean_number(c: str | Column) -> Column:
    """Numeric text with surrounding white space removed, as a double; 0 for null, blank, NA, NaN or junk."""
    t = F.regexp_replace(col_(c).cast("string"), r"^\s+|\s+$", "")
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.coalesce(F.when(ok, t.try_cast("double")), F.lit(0.0))


def one_hot(value: Column, vocabulary: Sequence[str]) -> Column:
    """An array with 1.0 in the slot of the value and 0.0 elsewhere: one expression, however many values there are."""
    known = F.lit(list(vocabulary)).cast("array<string>")
    return F.transform(known, lambda v: F.when(value.cast("string") == v, 1.0).otherwise(0.0))
