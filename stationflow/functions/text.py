"""Time literals, time arithmetic and text renderings of values."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def ntz(value: str | datetime | Column) -> Column:
    """A zone-less timestamp literal from text or a naive ``datetime``."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | date) -> Column:
    return F.lit(str(value)).cast("date")


def ntz_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp.

    The wall-clock fields are read as UTC explicitly, so the result does not
    depend on the session time zone (whose daylight-saving gaps would shift
    or merge wall-clock times).
    """
    instant = F.make_timestamp(
        F.year(col),
        F.month(col),
        F.dayofmonth(col),
        F.hour(col),
        F.minute(col),
        F.extract(F.lit("SECOND"), col),
        F.lit("UTC"),
    )
    return F.unix_micros(instant)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a double."""
    return (ntz_micros(end) - ntz_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def whole_hours_floor(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down (negative if ``end`` is earlier)."""
    return F.floor((ntz_micros(end) - ntz_micros(start)) / F.lit(MICROS_PER_HOUR)).cast("bigint")


def timestamp_text(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a zone-less timestamp."""
    return F.substring(col.cast("string"), 1, 19)


_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_decimal(col: Column) -> Column:
    """Shortest decimal text that reads back as the same double, without exponent.

    Spark renders doubles below 1e-3 or from 1e7 upwards in scientific
    notation (``1.0E-4``); those are rewritten by moving the decimal point.
    The result always has a digit after the point (``45.0``).
    """
    text = col.cast("string")
    sign = F.regexp_extract(text, _SCI, 1)
    lead = F.regexp_extract(text, _SCI, 2)
    frac = F.regexp_extract(text, _SCI, 3)
    exp = F.regexp_extract(text, _SCI, 4).cast("int")
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    split = F.concat(
        sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2)
    )
    large = F.when(n <= exp + 1, whole).otherwise(split)
    return F.when(text.contains("E"), F.when(exp < 0, small).otherwise(large)).otherwise(text)
