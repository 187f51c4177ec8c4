"""Seeded, data-independent splits and samples.

Both are pure functions of the ids, so they need no shuffle, repeat exactly
under the same seed on any cluster layout, and keep every row of a key on one
side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The split's hash: a Lehmer-style mix over the Mersenne prime 2^31 - 1.
SPLIT_PRIME = 2147483647
SPLIT_USER_MULTIPLIER = 1000003
SPLIT_ITEM_MULTIPLIER = 7919
SPLIT_MIX_MULTIPLIER = 48271
DEFAULT_SPLIT_SEED = 42


def holdout_is_train(user_col="user_id", item_col="item_id", train_percent: int = 60,
                     seed: int = DEFAULT_SPLIT_SEED) -> Column:
    """True when a (user, item) pair falls on the training side.

    h = (user * 1000003 + item * 7919 + seed) mod p, and the pair trains when
    ((h * h mod p) * 48271 mod p) mod 100 < train_percent, with p = 2^31 - 1,
    all in exact 64-bit arithmetic (every intermediate stays below 2^63).
    """
    u = F.col(user_col) if isinstance(user_col, str) else user_col
    i = F.col(item_col) if isinstance(item_col, str) else item_col
    p = F.lit(SPLIT_PRIME).cast("bigint")
    h = F.pmod(u * F.lit(SPLIT_USER_MULTIPLIER) + i * F.lit(SPLIT_ITEM_MULTIPLIER)
               + F.lit(seed).cast("bigint"), p)
    mixed = F.pmod(F.pmod(h * h, p) * F.lit(SPLIT_MIX_MULTIPLIER), p)
    return F.pmod(mixed, F.lit(100)) < F.lit(train_percent)


def user_in_sample(user_col="user_id", fraction: float = 0.02, seed: int = 7) -> Column:
    """True for a seeded, independent sample of users with chance ``fraction``.

    The decision is a hash of (seed, user) mapped to [0, 1), so a user is kept
    or dropped as a whole, independently of its data.
    """
    u = F.col(user_col) if isinstance(user_col, str) else user_col
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), u), F.lit(buckets))
    return h < F.lit(int(round(fraction * buckets)))
