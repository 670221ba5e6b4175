"""Parsing and formatting expressions shared by the jobs.

Raw feeds carry numbers and flags as text with dirty variants (padding,
case changes, sentinels, words).  These helpers state the reading rules
once, as Catalyst expressions.  Spark runs in ANSI mode, where a bad
``cast`` fails the job, so every numeric read is guarded by a pattern test
and ``try_cast``.  Patterns end in ``\\z`` rather than ``$``: in Java regular
expressions ``$`` also matches before a final line terminator, which would
let ``"12\\r"`` pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel that idle cab reports carry in zone and passenger fields,
# quotes included.
NULL_SENTINEL = "'null'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_fields(line: Column | str) -> Column:
    """Split a line at every comma, dropping trailing empty fields, no trimming.

    ``a,,b,,`` gives ``[a, "", b]``.  Inner empty fields are kept; a trailing
    carriage return is part of the last field.
    """
    return F.split(F.regexp_replace(_col(line), ",+\\z", ""), ",", -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th element of an array, null when absent."""
    return F.get(fields, position - 1)


def signed_int(text: Column | str, to: str = "bigint") -> Column:
    """Read an optional minus sign followed by ASCII digits; null otherwise.

    No spaces, no plus sign, no decimals.  Values outside the target type
    also give null.
    """
    t = _col(text)
    return F.when(t.rlike("^-?[0-9]+\\z"), t.try_cast(to))


def digits_to_long(text: Column | str, to: str = "bigint") -> Column:
    """Read text trimmed of spaces as a whole number when it is all digits.

    Only the space character is trimmed (tabs stay and make the text
    unreadable).  Anything else, including signs, words and empty text,
    gives null.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike("^[0-9]+\\z"), t.try_cast(to))


def passengers_or_zero(text: Column | str) -> Column:
    """Passenger count of a per-record cab report.

    The sentinel ``'null'`` in any letter case counts as 0, all digits count
    as that number (after trimming spaces), anything else gives null so the
    caller can leave the row out.
    """
    t = F.trim(_col(text))
    return F.when(F.lower(t) == NULL_SENTINEL, F.lit(0).cast("bigint")).otherwise(digits_to_long(t))


def equals_ignore_case(text: Column | str, word: str) -> Column:
    """True when the text equals ``word`` ignoring letter case, untrimmed.

    Null text gives false, not null, so the result can split rows into
    classes.
    """
    return F.coalesce(F.lower(_col(text)) == word.lower(), F.lit(False))


def yes_flag(text: Column | str) -> Column:
    """``yes`` in any case is true, ``no`` in any case false, else null."""
    low = F.lower(_col(text))
    return F.when(low == "yes", F.lit(True)).when(low == "no", F.lit(False))


def half_up_2dp(total: Column | str, count: Column | str) -> Column:
    """The exact quotient ``total / count`` rounded half up to two decimals, as text.

    Integer arithmetic keeps it exact: ``c = (200 * total + count) div
    (2 * count)`` is the quotient in hundredths, rounded half up, for
    non-negative totals.  The text always has a point and two decimals,
    for example ``1.50``, ``3.13`` (for 3.125) or ``4.00``.
    """
    c = int_div(_col(total).cast("bigint") * 200 + _col(count), _col(count).cast("bigint") * 2)
    return F.concat(
        int_div(c, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad(F.pmod(c, F.lit(100)).cast("string"), 2, "0"),
    )


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Whole-number division truncated toward zero, exact for 64-bit values."""
    num = _col(numerator).cast("bigint")
    den = _col(denominator).cast("bigint")
    # num - num % den is an exact multiple of den (the remainder takes the
    # dividend's sign), so the decimal quotient is an exact integer.
    exact = (num - num % den).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return F.when(den != 0, exact.cast("bigint"))


def tuple_text(*cols: Column | str) -> Column:
    """Render fields as ``(a,b,c)``; null fields print as ``null``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
