"""Join helpers that broadcast only what is proven small.

A broadcast hint is placed only after counting the side to broadcast; above
the limit the join is left to the planner and adaptive execution, which picks
a sort-merge join and splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a broadcast key table (ids plus a few columns).
MAX_BROADCAST_ROWS = 1_000_000
# Words of 64 bits in a Bloom filter of join keys: 64 million bits.
FILTER_WORDS = 1 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      bound: int | None = None) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    ``bound`` is a known upper bound on the rows of ``df`` (for example the
    row count of the table it was derived from); without one, ``df`` is
    counted.
    """
    n = bound if bound is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def may_match(big: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """``big`` with a column ``may_match``: false only where its key is not in ``keys``.

    The keys are hashed into a Bloom filter of ``FILTER_WORDS`` words of 64 bits,
    so the broadcast side never has more rows than that, however many keys
    there are.  With many more keys than bits most rows are marked, and an
    exact join after the filter has more left to do.  Key columns need the
    same types on both sides; null counts as a key of its own.
    """
    cols = [on] if isinstance(on, str) else list(on)
    digest = F.xxhash64(*cols)
    word = digest.bitwiseAND(F.lit(FILTER_WORDS - 1))
    bit = F.shiftrightunsigned(digest, 58).cast("int")
    words = (keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    hit = F.call_function("getbit", F.coalesce("_bits", F.lit(0).cast("long")), bit) == 1
    return (big.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
            .withColumn("may_match", hit).drop("_word", "_bits"))


def restrict_to_keys(big: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``keys`` (a semi join).

    A Bloom filter drops nearly all other rows where ``big`` is scanned, so
    only rows that match can be shuffled to the exact join that follows.
    """
    cols = [on] if isinstance(on, str) else list(on)
    distinct_keys = keys.select(*cols).distinct()
    return (may_match(big, distinct_keys, cols).where("may_match").drop("may_match")
            .join(distinct_keys, cols, "left_semi"))
