"""Parsing of text fields into numbers and dates.

Each function returns a Column built from Spark's own functions, so parsing
runs inside whole-stage generated code, is the same whatever the ANSI setting
(``try_*`` forms never raise), and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# A valid rating: after removing surrounding spaces, an optional sign and digits.
RATING_PATTERN = r"^[+-]?[0-9]+\z"


def is_valid_rating(col: Column | str) -> Column:
    """True when the rating text is a whole number; NULL text gives False."""
    return F.coalesce(F.trim(_c(col)).rlike(RATING_PATTERN), F.lit(False))


def rating_value(col: Column | str, dtype: str = "int") -> Column:
    """The whole number of a valid rating text (NULL for anything else)."""
    t = F.trim(_c(col))
    return F.when(t.rlike(RATING_PATTERN), t.try_cast(dtype))


def rating_reason(col: Column | str) -> Column:
    """Why a rating is not valid: 'missing', 'empty' or 'not_integer'; NULL when valid."""
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(F.trim(c) == "", F.lit("empty"))
        .when(~F.trim(c).rlike(RATING_PATTERN), F.lit("not_integer"))
    )


def whole_number(col: Column | str, dtype: str = "bigint") -> Column:
    """Text that is exactly an optional sign and digits (spaces around allowed), else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast(dtype))


def decimal_number(col: Column | str) -> Column:
    """Text of an optional sign, digits and perhaps a point with further digits (spaces around allowed) as a double, else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), t.try_cast("double"))


# A count field: optional sign, digits, optionally a point and digits; the whole part is kept.
COUNT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"


def count_number(col: Column | str) -> Column:
    """Whole-number part of a count text as a 32-bit int ('43.0' -> 43, '-3.9' -> -3).

    Empty or other text, or a value outside the 32-bit range, gives NULL.
    """
    whole = F.regexp_extract(F.trim(_c(col)), COUNT_PATTERN, 1)
    return F.when(whole != "", whole.try_cast("int"))


# A decimal amount: optional sign, digits with an optional fraction, or a bare fraction.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def bid_amount(col: Column | str) -> Column:
    """Amount of a bid text as a double; '' or non-numeric text gives NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("double"))


# Month-first report date at the start of the text: month/day/year, 1-2, 1-2 and 1-4 digits.
DATE_PREFIX = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})"


def report_date(col: Column | str) -> Column:
    """The calendar date at the start of a month-first date text, NULL unless it is a real date."""
    c = _c(col)
    month = F.regexp_extract(c, DATE_PREFIX, 1)
    day = F.regexp_extract(c, DATE_PREFIX, 2)
    year = F.regexp_extract(c, DATE_PREFIX, 3)
    iso = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(month != "", F.try_to_date(iso, "yyyy-MM-dd"))


def month_name(date: Column) -> Column:
    """Full English month name of a date ('March')."""
    return F.date_format(date, "MMMM")


# Date and clock time: month/day/year h:mm:ss AM|PM.
MODIFIED_PATTERN = (
    r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})\s+([0-9]{1,2}):([0-9]{2}):([0-9]{2})\s*(AM|PM)"
)


def modified_epoch_seconds(col: Column | str) -> Column:
    """Seconds since 1970 of a 'M/d/yyyy h:mm:ss AM' text, read as UTC; NULL if unreadable."""
    c = _c(col)
    date = report_date(F.regexp_extract(c, MODIFIED_PATTERN, 0))
    hour = F.regexp_extract(c, MODIFIED_PATTERN, 4).try_cast("int")
    minute = F.regexp_extract(c, MODIFIED_PATTERN, 5).try_cast("int")
    second = F.regexp_extract(c, MODIFIED_PATTERN, 6).try_cast("int")
    pm = F.regexp_extract(c, MODIFIED_PATTERN, 7) == "PM"
    hour24 = (hour % 12) + F.when(pm, 12).otherwise(0)
    ok = date.isNotNull() & hour.between(1, 12) & (minute < 60) & (second < 60)
    seconds = (
        F.unix_date(date).cast("bigint") * 86400 + hour24 * 3600 + minute * 60 + second
    )
    return F.when(ok, seconds)


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of a count of seconds since 1970, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(seconds) / 86400).cast("int"))


def epoch_to_date(seconds: Column | str) -> Column:
    """Seconds since 1970 as 'yyyy-MM-dd' text in the session time zone."""
    return F.from_unixtime(_c(seconds), "yyyy-MM-dd")


def row_to_line(cols: list[str], sep: str = ",") -> Column:
    """Join fields with ``sep``, no quoting; a NULL field becomes the text 'null'."""
    return F.array_join(F.array(*[F.col(f"`{c}`").cast("string") for c in cols]), sep, "null")


def strip_brackets(col: Column | str) -> Column:
    """Delete every '[' and ']' character."""
    return F.translate(_c(col), "[]", "")
