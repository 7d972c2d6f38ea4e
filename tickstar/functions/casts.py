"""Numeric casts of JSON text.

Integers always go through ``decimal(38,0)``: a direct cast of ``'1200.0'`` to
``bigint`` is NULL, and the decimal cast rounds half away from zero
(``'2.5'`` -> 3) and accepts exponent text (``'1.2E16'``).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tickstar.functions.json import _col


# Number text: a decimal with an optional exponent, or a name of infinity or NaN. A
# cast alone would also take type suffixes ("12.5d") and hexadecimal text.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; infinities and other values are unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def try_double(c: Column | str) -> Column:
    """Text to a 64-bit float; NULL for junk, empty text and NaN.

    Surrounding blanks are ignored and infinities are kept.
    """
    c = _col(c)
    return nan_to_null(F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double")))


def try_integer(c: Column | str) -> Column:
    """Text to a 64-bit integer, rounded half away from zero; NULL on failure.

    NaN, infinities and values beyond the 64-bit range give NULL.
    """
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def default_zero(c: Column | str, zero: float | int = 0) -> Column:
    """NULL becomes ``zero``."""
    return F.coalesce(_col(c), F.lit(zero))


def strict_integer(c: Column | str, what: str = "value") -> Column:
    """Text to a 64-bit integer, rounded half away from zero.

    NULL stays NULL. Text that is not a number, or a number beyond the 64-bit
    range, fails the job whatever the session's ANSI setting.
    """
    c = _col(c)
    cast = try_integer(c)
    message = F.concat(F.lit(f"{what} is not a 64-bit number: "), c)
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        cast.isNull(), F.raise_error(message).cast("bigint")).otherwise(cast)


def is_numeric_text(c: Column | str) -> Column:
    """True when the text reads as a finite number, of any size."""
    return F.coalesce(F.abs(try_double(c)) < float("inf"), F.lit(False))
