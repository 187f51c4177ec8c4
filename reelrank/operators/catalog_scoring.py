"""Score users against the whole catalog without materializing user x item pairs.

Ranking every unrated catalog movie for a user needs every dot product of that
user with the catalog, but not a row per pair.  Users are streamed through
``mapInPandas`` in Arrow batches; each task multiplies a chunk of user vectors
by the catalog's factor matrix (numpy, double precision), masks the movies
each user already rated, applies the strict score cut, and emits only what
was asked for: candidate pairs, confident scores, a top-k list, or counts.
For a top-k list most products are never taken: movies with similar vectors
form a tree of groups, and a group is skipped for a user when the limits of its
vectors show that none of its movies can reach the user's list.

The catalog side is broadcast, so its size is checked first.  Up to
``max_block_items`` movies form one block; a larger catalog is cut into
hash blocks that are scored in turn and combined by Spark (a union for
pairs and scores, a grouped sum for counts, a per-user top-k over the block
winners for rankings).  A user's rated list is bounded by the catalog size,
because it is restricted to catalog movies and deduplicated before it is
collected.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import bounded_broadcast

# The scoring functions run in Python workers.  Ship them by value so that a
# cluster needs only numpy and pandas, not this package, on its executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODES = ("pairs", "scores", "top", "counts")
DEFAULT_MAX_BLOCK_ITEMS = 2_000_000
# Target number of doubles in one score matrix chunk (users x catalog).
CHUNK_CELLS = 2_000_000
# Movies in the smallest groups of similar vectors.  Users go through the groups
# together: this many, or fewer where they rated this many movies.
GROUP_ITEMS = 256
CHUNK_USERS = 30_000
CHUNK_RATED = 5_000_000
# User vectors that are read to see in which directions movies have to be alike.
SAMPLE_USERS = 10_000

OUTPUT_SCHEMAS = {
    "pairs": "user_id BIGINT, item_id BIGINT",
    "scores": "user_id BIGINT, item_id BIGINT, prediction DOUBLE",
    "top": "user_id BIGINT, position INT, item_id BIGINT, prediction DOUBLE",
    "counts": ("user_id BIGINT, catalog_items BIGINT, rated_in_catalog BIGINT, "
               "candidates BIGINT, scored BIGINT, confident BIGINT"),
}


def rated_catalog_lists(rated_pairs: DataFrame, catalog_ids: DataFrame,
                        catalog_bound: int | None = None) -> DataFrame:
    """``user_id, rated ARRAY<BIGINT>``: distinct catalog movies each user rated.

    Pairs outside the catalog are dropped by a broadcast semi join (the
    catalog is small and bounded), then deduplicated map-side, so a user's list
    never exceeds the catalog size however many events the user has.
    """
    in_catalog = rated_pairs.select("user_id", "item_id").join(
        bounded_broadcast(catalog_ids.select("item_id").distinct(), bound=catalog_bound),
        "item_id", "left_semi")
    return (in_catalog.distinct()
            .groupBy("user_id").agg(F.collect_list("item_id").alias("rated")))


def _catalog_arrays(catalog_factors: DataFrame):
    """Collect a bounded catalog block to the driver as sorted numpy arrays.

    Returns item ids (sorted), the factor matrix (zeros where a movie has no
    complete vector) and a flag per movie telling whether it has one.  The
    conversion works on Arrow buffers, with no per-movie Python loop.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    table = catalog_factors.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("features").cast("array<double>").alias("features")).toArrow()
    ids = np.asarray(table.column("item_id").to_numpy(zero_copy_only=False), dtype=np.int64)
    feats = table.column("features").combine_chunks()
    n = len(ids)
    lengths = pc.fill_null(pc.list_value_length(feats), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    rank = int(lengths.max()) if n else 0
    has = (lengths == rank) & (rank > 0)
    mat = np.zeros((n, rank), dtype=np.float64)
    if rank and has.any():
        full = feats.filter(pa.array(has))
        values = full.flatten()
        complete = pc.fill_null(pc.is_valid(values), False).to_numpy(zero_copy_only=False)
        block = pc.fill_null(values, 0.0).to_numpy(zero_copy_only=False).reshape(-1, rank)
        ok = complete.reshape(-1, rank).all(axis=1)
        rows = np.flatnonzero(has)
        mat[rows] = block
        has[rows[~ok]] = False
        mat[rows[~ok]] = 0.0
    order = np.argsort(ids, kind="stable")
    return ids[order], mat[order], has[order]


def _axes(vectors: np.ndarray):
    """Axes along which these user vectors spread alike, or None: two matrices, to turn users and movies.

    The product of a turned user and a turned movie is that of the two as they were,
    but movies that are close in each turned value are predicted alike.
    """
    with np.errstate(all="ignore"):
        moments = vectors.T @ vectors
        size = np.trace(moments) / max(1, len(moments))
        if not (np.isfinite(moments).all() and 1e-100 < size < 1e100):
            return None
    spread, turn = np.linalg.eigh(moments / size)
    spread = np.sqrt(np.maximum(spread, 0) + 0.01)  # bounded, so that turning costs few digits
    return turn / spread, turn * spread


def _similar_groups(mat: np.ndarray, has_item: np.ndarray, axes=None):
    """Small groups of similar rows of ``mat``, and the tree of larger groups that they came from.

    A group is halved at the median of its widest column until it is small enough.
    Returns the rows of each small group, the middle and half width of its values, and
    the tree: for every group, the whole first, where its halves begin (for a small
    group minus its number), and the middle and half width of its values.  With ``axes``
    all values are those of the turned rows; the matrix that turns users comes last.
    """
    turn_users = None
    if axes is not None:
        turn_users, turn_items = axes
        with np.errstate(all="ignore"):
            mat = mat @ turn_items
            spread = np.cov(mat[has_item].T) if has_item.sum() > 1 else np.array(np.nan)
        if spread.ndim == 2 and np.isfinite(spread).all():  # turn once more, to where the movies differ most
            turn = np.linalg.eigh(spread)[1]
            mat, turn_users = mat @ turn, turn_users @ turn
    rows = np.flatnonzero(has_item)
    members, halves, low, high = [rows] if len(rows) else [], [], [], []
    for rows in members:  # grows on the way
        values = mat[rows]
        low.append(values.min(axis=0))
        high.append(values.max(axis=0))
        halves.append(0)
        if len(rows) > GROUP_ITEMS:
            values = np.nan_to_num(values)
            order = np.argpartition(values[:, np.argmax(np.ptp(values, axis=0))], len(rows) // 2)
            members[len(halves) - 1], halves[-1] = None, len(members)
            members += [np.sort(rows[order[:len(rows) // 2]]), np.sort(rows[order[len(rows) // 2:]])]
    low, high = (np.array(x).reshape(len(members), mat.shape[1]) for x in (low, high))
    with np.errstate(all="ignore"):
        middle, half = (low + high) / 2, (high - low) / 2
    halves = np.array(halves, dtype=np.int64)
    small = np.flatnonzero(halves == 0)
    halves[small] = -np.arange(len(small))
    return [members[g] for g in small], middle[small], half[small], (halves, middle, half), turn_users


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches' users in chunks of about ``CHUNK_USERS``, fewer where they rated much."""
    waiting, users, rated = [], 0, 0
    for pdf in batches:
        for start in range(0, len(pdf), CHUNK_USERS):
            part = pdf.iloc[start:start + CHUNK_USERS]
            waiting.append(part)
            users += len(part)
            rated += sum(len(r) for r in part["rated"] if r is not None)
            if users >= CHUNK_USERS or rated >= CHUNK_RATED:
                yield pd.concat(waiting, ignore_index=True)
                waiting, users, rated = [], 0, 0
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def _block_scorer(mode: str, bc, min_score: float, k: int, digits: int | None, margin: float):
    """The per-partition function for ``mapInPandas``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, mat, has_item, groups = bc.value
        if mode == "top":
            for part in _chunks(batches):
                out = _top_chunk(part, ids, mat, groups, min_score, k, digits, margin)
                if out is not None and len(out):
                    yield out
            return
        chunk = max(1, CHUNK_CELLS // max(1, len(ids)))
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                out = _score_chunk(pdf.iloc[start:start + chunk], ids, mat, has_item, mode, min_score, digits)
                if len(out):
                    yield out

    return run


def _rounded(scores: np.ndarray, digits: int | None) -> np.ndarray:
    if digits is None:
        return scores
    return np.copysign(np.floor(np.abs(scores) * 10**digits + 0.5) / 10**digits, scores) + 0.0  # half up


def _user_matrix(part: pd.DataFrame, rank: int):
    """The users' vectors (zeros where one is missing) and whether each has one."""
    feats = part["features"].to_numpy()
    has_user = np.array([f is not None and len(f) == rank for f in feats], dtype=bool)
    umat = np.zeros((len(part), rank), dtype=np.float64)
    if has_user.any():
        umat[has_user] = np.stack(feats[has_user])
    return umat, has_user


def _rated_cells(part: pd.DataFrame, ids: np.ndarray) -> np.ndarray:
    """The sorted cells (user row times catalog size plus column) of what the users rated."""
    lists = part["rated"].to_numpy()
    sizes = np.array([0 if r is None else len(r) for r in lists], dtype=np.int64)
    if not sizes.sum() or not len(ids):
        return np.empty(0, dtype=np.int64)
    rated = np.concatenate([np.asarray(r, dtype=np.int64) for r, n in zip(lists, sizes) if n])
    cols = np.minimum(np.searchsorted(ids, rated), len(ids) - 1)
    cells = np.repeat(np.arange(len(part)), sizes) * len(ids) + cols
    return np.unique(cells[ids[cols] == rated])


def _best(rows, cols, vals, k: int, margin: float):
    """The ``k`` best cells of each row, by value and then column, and with a margin those close behind; and their positions."""
    order = np.lexsort((cols, -vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    first = np.searchsorted(rows, rows, side="left")
    position = np.arange(len(rows)) - first + 1
    keep = position <= k
    if margin > 0:
        last = np.minimum(first + k, np.searchsorted(rows, rows, side="right")) - 1
        keep |= vals >= vals[last] - margin
    return rows[keep], cols[keep], vals[keep], position[keep]


def _top_chunk(part: pd.DataFrame, ids, mat, groups, min_score: float, k: int, digits: int | None, margin: float):
    """The best unrated movies of each user, by prediction and then smaller item id."""
    members, _, _, (halves, middle, half), turn_users = groups
    umat, has_user = _user_matrix(part, mat.shape[1])
    known = np.flatnonzero(has_user)
    if not members or not len(known):
        return None
    vectors, n_items = umat[known], len(ids)
    rated = _rated_cells(part, ids)
    with np.errstate(all="ignore"):
        turned = vectors if turn_users is None else vectors @ turn_users
        # One product with a group's middle and half width gives the most that its movies can score.
        turned = np.hstack([turned, np.abs(turned)])
        limits = np.hstack([middle, half])
        # What rounding, in the products or to ``digits``, can add to a score.
        longest = np.nan_to_num(np.abs(mat), posinf=0.0).max()
        slack = 1e-11 * np.abs(vectors).sum(axis=1) * longest + (0 if digits is None else 10.0**-digits)
        floor = np.full(len(known), min_score) - slack
        skip = k - 1 + np.bincount(rated // n_items, minlength=len(part))[known]

        def raise_floor(at, scores):
            """The list reaches the k-th best unrated score of any group."""
            scores = np.where(np.isnan(scores), -np.inf, scores)
            scores.sort(axis=1)
            reached = scores[np.arange(len(at)), scores.shape[1] - 1 - skip[at]]
            floor[at] = np.fmax(floor[at], reached - margin - 2 * slack[at])

        # Start in the small group at the end of the more promising halves.
        likely = np.zeros(len(known), dtype=np.int64)
        while len(at := np.flatnonzero(halves[likely] > 0)):
            first = halves[likely[at]]
            one, other = (np.einsum("ij,ij->i", turned[at], limits[g]) for g in (first, first + 1))
            likely[at] = first + (other > one)
        likely = -halves[likely]
        for g in np.unique(likely):
            at = np.flatnonzero((likely == g) & (skip < len(members[g])))
            if len(at):
                raise_floor(at, vectors[at] @ mat[members[g]].T)

        def best(found):
            """The best of the cells found so far, less those that are rated or not above the cut."""
            rows, cols = map(np.concatenate, zip(*found))
            free = ~np.isin(known[rows] * n_items + cols, rated)
            rows, cols = rows[free], cols[free]
            vals = np.zeros(len(rows))
            for j in range(mat.shape[1]):  # in this order whatever the chunk, so that equal vectors score alike
                vals += vectors[rows, j] * mat[cols, j]
            vals = _rounded(vals, digits)
            above = vals > min_score
            return _best(rows[above], cols[above], vals[above], k, margin)

        found, waiting = [(np.empty(0, dtype=np.int64),) * 2], 0
        todo = [(0, np.arange(len(known)), turned @ limits[0])]
        while todo:
            g, at, reach = todo.pop()
            at = at[~(reach < floor[at] - slack[at])]
            if not len(at):
                continue
            if halves[g] > 0:  # the more promising half comes first, so that the others' limits are higher
                first = halves[g]
                reach = limits[first:first + 2] @ turned[at].T
                order = (0, 1) if reach[0].sum() < reach[1].sum() else (1, 0)
                todo += [(first + i, at, reach[i]) for i in order]
                continue
            rows_of = members[-halves[g]]
            scores = vectors[at] @ mat[rows_of].T
            above = scores >= floor[at, None]
            many = np.flatnonzero(np.count_nonzero(above, axis=1) > skip[at])
            if len(many):
                raise_floor(at[many], scores[many])
                above[many] = scores[many] >= floor[at[many], None]
            r, c = np.divmod(np.flatnonzero(above), len(rows_of))
            found.append((at[r], rows_of[c]))
            waiting += len(r)
            if waiting > 4 * k * len(known):
                rows, cols, vals, position = best(found)
                found, waiting = [(rows, cols)], 0
                full = position == k
                floor[rows[full]] = np.fmax(floor[rows[full]], vals[full] - margin - 2 * slack[rows[full]])
        rows, cols, vals, position = best(found)
    return pd.DataFrame({"user_id": part["user_id"].to_numpy(dtype=np.int64)[known[rows]], "position": position.astype(np.int32),
                         "item_id": ids[cols], "prediction": vals})


def _score_chunk(part: pd.DataFrame, ids, mat, has_item, mode, min_score, digits):
    n_users, n_items = len(part), len(ids)
    users = part["user_id"].to_numpy(dtype=np.int64)
    # Candidate mask: catalog movies the user has not rated.
    cand = np.ones((n_users, n_items), dtype=bool)
    rated = _rated_cells(part, ids)
    cand.reshape(-1)[rated] = False
    if mode == "pairs":
        rows, cols = np.nonzero(cand)
        return pd.DataFrame({"user_id": users[rows], "item_id": ids[cols]})

    umat, has_user = _user_matrix(part, mat.shape[1])
    scorable = cand & has_item[None, :] & has_user[:, None]
    scores = _rounded(umat @ mat.T, digits)
    confident = scorable & (scores > min_score)

    if mode == "counts":
        rated_in = np.bincount(rated // max(1, n_items), minlength=n_users)
        return pd.DataFrame({
            "user_id": users,
            "catalog_items": np.full(n_users, n_items, dtype=np.int64),
            "rated_in_catalog": rated_in,
            "candidates": n_items - rated_in,
            "scored": scorable.sum(axis=1).astype(np.int64),
            "confident": confident.sum(axis=1).astype(np.int64),
        })
    rows, cols = np.nonzero(confident)
    return pd.DataFrame({"user_id": users[rows], "item_id": ids[cols],
                         "prediction": scores[rows, cols]})


class PreparedCatalog:
    """A catalog's factor blocks, collected and broadcast once for reuse."""

    def __init__(self, catalog_factors: DataFrame,
                 max_block_items: int = DEFAULT_MAX_BLOCK_ITEMS, bound: int | None = None,
                 user_factors: DataFrame | None = None):
        """``bound``: a known upper bound on the catalog's rows (else counted).

        ``user_factors``: the model's user vectors.  The first ``SAMPLE_USERS`` of them show which
        movies are alike for users, which makes top lists faster and leaves them as they are.
        """
        spark = catalog_factors.sparkSession
        axes = None
        if user_factors is not None:
            _, vectors, has = _catalog_arrays(user_factors.select(F.col("user_id").alias("item_id"), "features").limit(SAMPLE_USERS))
            axes = _axes(vectors[has])
        upper = bound if bound is not None else catalog_factors.count()
        self.n_blocks = max(1, math.ceil(upper / max_block_items))
        self.blocks = []
        self.n_items = 0
        for b in range(self.n_blocks):
            block = catalog_factors if self.n_blocks == 1 else catalog_factors.where(
                F.pmod(F.xxhash64("item_id"), F.lit(self.n_blocks)) == b)
            arrays = _catalog_arrays(block)
            self.n_items += len(arrays[0])
            fits = axes is not None and arrays[1].shape[1] == len(axes[0])
            self.blocks.append(spark.sparkContext.broadcast((*arrays, _similar_groups(*arrays[1:], axes if fits else None))))

    def release(self) -> None:
        for bc in self.blocks:
            bc.unpersist()


def spread_users(users: DataFrame) -> DataFrame:
    """Spread users over all cores.

    Spark sizes tasks by bytes, which puts thousands of users into one task,
    though each of them is to be scored against the whole catalog.
    """
    return users.repartition(2 * users.sparkSession.sparkContext.defaultParallelism)


def score_against_catalog(users: DataFrame, catalog_factors: DataFrame | None, mode: str,
                          min_score: float = 3.5, k: int = 10,
                          max_block_items: int = DEFAULT_MAX_BLOCK_ITEMS,
                          prepared: PreparedCatalog | None = None,
                          catalog_bound: int | None = None, digits: int | None = None,
                          margin: float = 0.0, user_factors: DataFrame | None = None) -> DataFrame:
    """Score each user against every catalog movie it has not rated.

    ``users``: ``user_id``, ``features`` (null for a user without factors)
    and ``rated`` (catalog movies already rated, may be null).
    ``catalog_factors``: one row per catalog movie, ``item_id`` and
    ``features`` (null when the model has no vector for it); or pass a
    ``PreparedCatalog`` to reuse one that is already broadcast.
    ``user_factors``: the model's user vectors, if many users are to get top lists
    (see ``PreparedCatalog``).

    Modes: ``pairs`` -- every unrated catalog movie; ``scores`` -- unrated
    movies scoring strictly above ``min_score``; ``top`` -- the ``k`` best of
    those, by score descending then smaller item id, with ``position``;
    ``counts`` -- per-user catalog size, rated, candidate, scorable and
    confident counts.  With ``digits`` scores are rounded before they are cut and ordered.
    With a ``margin``, ``top`` also returns every movie that scores at most that much
    below the k-th best.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    catalog = prepared or PreparedCatalog(catalog_factors, max_block_items, catalog_bound, user_factors)
    prepared_users = users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("features").cast("array<double>").alias("features"),
        F.coalesce(F.col("rated").cast("array<bigint>"),
                   F.array().cast("array<bigint>")).alias("rated"))
    parts = [prepared_users.mapInPandas(_block_scorer(mode, bc, float(min_score), int(k), digits, float(margin)),
                                        OUTPUT_SCHEMAS[mode])
             for bc in catalog.blocks]
    if len(parts) == 1:
        return parts[0]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    if mode in ("pairs", "scores"):
        return combined
    n_items = catalog.n_items
    if mode == "counts":
        return combined.groupBy("user_id").agg(
            F.lit(n_items).cast("bigint").alias("catalog_items"),
            F.sum("rated_in_catalog").alias("rated_in_catalog"),
            (F.lit(n_items) - F.sum("rated_in_catalog")).cast("bigint").alias("candidates"),
            F.sum("scored").alias("scored"), F.sum("confident").alias("confident"))
    w = Window.partitionBy("user_id").orderBy(F.desc("prediction"), F.asc("item_id"))
    ranked = combined.withColumn("position", F.row_number().over(w))
    keep = F.col("position") <= k
    if margin > 0:
        kth = F.max(F.when(keep, -F.col("prediction"))).over(Window.partitionBy("user_id"))
        ranked = ranked.withColumn("kth", -kth)
        keep = keep | (F.col("prediction") >= F.col("kth") - margin)
    return (ranked.where(keep)
            .select("user_id", F.col("position").cast("int"), "item_id", "prediction"))
