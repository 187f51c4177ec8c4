"""Exact rounding of means, half up, as a printed report shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings are summed exactly as decimals with this many fraction digits.
SUM_SCALE = 6


def exact_sum(c) -> Column:
    """Sum of a DOUBLE column as an exact DECIMAL(38, 6) aggregate."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(f"decimal(38,{SUM_SCALE})"))


def mean_half_up(total_col: str, count_col: str, digits: int = 1) -> Column:
    """Round ``total / count`` to ``digits`` places, halves up, exactly.

    ``total_col`` names an exact decimal sum (see ``exact_sum``) of
    non-negative values and ``count_col`` their count.  With m = total / count
    and s = 10**digits the result is floor(m * s + 1/2) / s, computed as the
    integral division (2 * s * total + count) div (2 * count).  No step rounds
    before the last one, so a mean of 4.2499... never becomes 4.3.  Null when
    the count is zero.
    """
    scale = 10 ** digits
    return F.expr(
        f"CASE WHEN `{count_col}` > 0 THEN "
        f"CAST((`{total_col}` * {2 * scale} + `{count_col}`) DIV (`{count_col}` * 2) AS DOUBLE)"
        f" / {float(scale)} END")
