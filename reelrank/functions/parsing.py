"""Strict text-to-number parsing.

Raw text fields are validated with a regular expression before they are cast,
so a malformed value becomes null (skipped or rejected by the caller) instead
of being read as something it is not.  Spaces around a field are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, then digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
# A plain run of digits, no sign.
DIGITS_PATTERN = r"^[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_trailing_cr(c) -> Column:
    """Drop exactly one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def parse_whole_number(c) -> Column:
    """BIGINT for a signed whole number (spaces trimmed), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def parse_digits(c) -> Column:
    """BIGINT for a non-empty run of digits (spaces trimmed), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def parse_decimal(c, allow_nan: bool = False) -> Column:
    """DOUBLE for a decimal number (spaces trimmed), else null.

    With ``allow_nan`` the literal ``NaN`` is accepted and read as NaN.
    """
    t = F.trim(_col(c))
    ok = t.rlike(DECIMAL_PATTERN)
    parsed = F.when(ok, t.try_cast("double"))
    if allow_nan:
        parsed = F.when(t == F.lit("NaN"), F.lit(float("nan"))).otherwise(parsed)
    return parsed
