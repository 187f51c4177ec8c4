"""Row-level assertions that fail the job instead of silently passing bad data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def require(condition: Column, value: Column, message: str) -> Column:
    """``value`` when ``condition`` holds, otherwise raise ``message``."""
    return F.when(condition, value).otherwise(F.raise_error(F.lit(message)))


def require_non_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail when any of ``columns`` holds a missing value; return ``df`` unchanged.

    The check runs at once as a single count of rows with a null in those
    columns.  Parquet row groups record their null counts, so groups without
    nulls are skipped from their footers and the check reads almost nothing.
    The returned DataFrame carries no check of its own, so the job's filters
    still reach the scan and unused columns are pruned; and no side-effecting
    predicate is left for the optimizer to copy across joins.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    counts = df.where(any_null).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    bad = [c for c in cols if counts is not None and counts[c]]
    if bad:
        raise ValueError(f"{table}: missing values in column(s) {', '.join(bad)}")
    return df


def to_int32(c, name: str | None = None) -> Column:
    """Narrow a BIGINT to INT, failing the job instead of wrapping on overflow."""
    col = F.col(c) if isinstance(c, str) else c
    label = name or (c if isinstance(c, str) else "value")
    fits = col.between(F.lit(INT32_MIN), F.lit(INT32_MAX))
    return require(fits | col.isNull(), col,
                   f"{label} does not fit in a 32-bit integer").cast("int")
