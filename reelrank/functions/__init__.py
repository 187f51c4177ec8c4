"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from reelrank.functions.parsing import (
    DECIMAL_PATTERN,
    DIGITS_PATTERN,
    WHOLE_NUMBER_PATTERN,
    parse_decimal,
    parse_digits,
    parse_whole_number,
    strip_one_trailing_cr,
)
from reelrank.functions.genres import split_genres
from reelrank.functions.rounding import exact_sum, mean_half_up
from reelrank.functions.split import holdout_is_train, user_in_sample
from reelrank.functions.checks import require, require_non_null, to_int32

__all__ = [
    "DECIMAL_PATTERN", "DIGITS_PATTERN", "WHOLE_NUMBER_PATTERN",
    "parse_decimal", "parse_digits", "parse_whole_number", "strip_one_trailing_cr",
    "split_genres", "exact_sum", "mean_half_up", "holdout_is_train", "user_in_sample",
    "require", "require_non_null", "to_int32",
]
