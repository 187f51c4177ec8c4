"""Genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_genres(c) -> Column:
    """Split a ``|``-separated genre string into an array.

    Trailing ``|`` characters are removed first, so ``"Drama|"`` gives
    ``["Drama"]``; empty parts inside the list are kept, and an empty or
    all-``|`` string gives one empty string.  Text and order are unchanged.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.split(F.regexp_replace(col, r"\|+$", ""), r"\|", -1)
