"""Strict, JVM-side parsers for the text fields of the raw feeds.

Every function here returns a Column expression, so parsing stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# The characters a number may consist of (with white space around it).
NUMBER_CHARACTERS = "0123456789+-.eE \t\n\r\f\x0b"

# A sale date as month/day/year: one or two digit month and day, four digit year.
MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(c: str | Column) -> Column:
    """Text read as a decimal number, NULL when it is anything else.

    Surrounding white space is ignored; words, a decimal comma, 'NaN',
    'Infinity', hex or type suffixes are not numbers. A number too large for a
    double comes back as +/-Infinity, which callers reject as non-finite.
    """
    c = _col(c)
    # The cast ignores surrounding white space and rejects malformed numbers; it also
    # accepts NaN, Infinity, type suffixes and hex floats, which contain other letters.
    # Text made only of digits, signs, points, exponent letters and white space that
    # casts is exactly a number of NUMBER_PATTERN.
    plain = F.translate(c, NUMBER_CHARACTERS, "") == F.lit("")
    return F.when(plain, c.try_cast("double"))


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def fits_int_after_truncation(c: str | Column) -> Column:
    """True when truncating the double toward zero gives a 32-bit int."""
    c = _col(c)
    return is_finite(c) & (c > F.lit(INT_MIN - 1.0)) & (c < F.lit(INT_MAX + 1.0))


def read_quantity(c: str | Column) -> Column:
    """Quantity text as an int truncated toward zero; NULL if unreadable or out of range.

    ``try_cast`` of a double to int truncates toward zero and gives NULL when
    the truncated value does not fit 32 bits (and for infinities), so the
    parsed number is evaluated once.
    """
    return read_number(c).try_cast("int")


def read_price(c: str | Column) -> Column:
    """Price text as a finite double; NULL if unreadable or non-finite.

    The pattern already rules out NaN; ``nullif`` evaluates its input once.
    """
    p = read_number(c)
    return F.nullif(F.nullif(p, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_mdy(c: str | Column) -> Column:
    """Sale date parsed strictly as M/d/yyyy, NULL otherwise.

    The text must be exactly month/day/year with one or two digit month and day
    and a four digit year, and name a real calendar date (2/30 is NULL).
    """
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def midpoint(low: str | Column, high: str | Column) -> Column:
    """(low + high) / 2; NULL if either bound is NULL."""
    return (_col(low) + _col(high)) / F.lit(2.0)


def join_parts(parts: list[str | Column], sep: str) -> Column:
    """Parts joined by a separator; NULL if any part is NULL (unlike concat_ws)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


def token(c: str | Column, pattern: str, index: int) -> Column:
    """0-based token of a regex split, NULL when there is no such token."""
    return F.get(F.split(_col(c), pattern), index)


def element(c: str | Column, index: int) -> Column:
    """0-based array element, NULL when the array is NULL or too short."""
    return F.get(_col(c), index)
