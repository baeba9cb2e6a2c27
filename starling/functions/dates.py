"""Lenient numeric parsing and calendar arithmetic on columns (UTC session assumed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent; nothing else counts as a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The usual spelling of a number, which DECIMAL(38,12) holds exactly.
PLAIN_NUMBER_PATTERN = r"^[0-9]{1,20}(\.[0-9]{1,12})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove white space of any kind from both ends of a string."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def numeric_text(c: Column | str) -> Column:
    """The trimmed text when it spells a decimal number, else null."""
    t = strip_whitespace(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t)


def lenient_int(c: Column | str) -> Column:
    """Parse text as INT: trim, truncate a decimal toward zero; junk, NaN, infinity or overflow give null.

    ``'3'``, ``'3.0'`` and ``'3.9'`` all give 3. The double step is what makes fractions
    truncate; ``try_cast`` turns out-of-range values into null under ANSI mode.
    """
    return numeric_text(c).try_cast("double").try_cast("int")


def lenient_decimal(c: Column | str, precision: int = 18, scale: int = 0) -> Column:
    """Parse a number (text or numeric) into DECIMAL(precision, scale), rounding halves away from zero."""
    # Halves are decided by the first digit that is dropped; cutting the text there rounds only once.
    cut = F.regexp_replace(numeric_text(c), rf"^([+-]?\d*\.\d{{{scale + 1}}})\d+$", "$1")
    text = _col(c).cast("string")
    exact = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text).otherwise(cut).try_cast("decimal(38,12)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def round_decimal(c: Column | str, precision: int = 18, scale: int = 0) -> Column:
    """Round a numeric column half away from zero into DECIMAL(precision, scale); null stays null."""
    return F.round(_col(c), scale).try_cast(f"decimal({precision},{scale})")


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The Gregorian date of (year, month, day), or null if any part is null or the date is impossible."""
    y, m, d = _col(year), _col(month), _col(day)
    text = F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string"))
    parsed = F.try_to_date(text, "y-M-d")
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), parsed)


def epoch_seconds_to_ts(c: Column | str) -> Column:
    """Epoch seconds (INT or BIGINT) to TIMESTAMP."""
    return F.timestamp_seconds(_col(c).cast("bigint"))


def epoch_millis_to_ts(c: Column | str, truncate_to_second: bool = True) -> Column:
    """Epoch milliseconds to TIMESTAMP.

    By default the epoch plus ``floor(ms / 1000)`` whole seconds, as the warehouse's
    integer division gives; with ``truncate_to_second=False`` the milliseconds stay.
    """
    ms = _col(c).cast("bigint")
    if truncate_to_second:
        return F.timestamp_seconds(F.floor(ms / F.lit(1000)))
    return F.timestamp_millis(ms)


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar parts of a UTC timestamp: hour, day, ISO week, month, year and weekday with Sunday = 0."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": (F.dayofweek(t) - 1).cast("int"),
    }
