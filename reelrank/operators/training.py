"""Splitting, fitting, evaluating and tuning matrix-factorization models.

A fit is explicit-feedback alternating least squares from ``pyspark.ml``:
user and item vectors minimizing the squared error over training rows plus
``reg * (n_u |u|^2 + n_i |v|^2)``.  Repeated training rows count each time.
Fits are reproducible for a fixed seed and block count, and they checkpoint
the item vectors to the shared checkpoint folder every ``checkpoint_interval``
iterations.  A long fit so survives the loss of executors without recomputing
its lineage, and Spark deletes the shuffle files of the iterations before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.checks import INT32_MAX, INT32_MIN, require
from reelrank.functions.split import DEFAULT_SPLIT_SEED, holdout_is_train
from reelrank.functions.vectors import dot
from reelrank.operators.history import to_interactions
from reelrank.operators.joins import bounded_broadcast
from reelrank.operators.numbering import numbered
from reelrank.sources.model_store import FactorModel, from_als_model
from reelrank.session import checkpoint_dir, exists, free_unused

# Fit settings: the ranks the search tries, in this order, with its iterations
# and regularization; then the final fit's iterations and regularization.
SEARCH_RANKS = (8, 6, 4, 10)
SEARCH_MAX_ITER = 10
SEARCH_REG = 0.1
FINAL_MAX_ITER = 20
FINAL_REG = 0.01
DEFAULT_SEED = 42
# Each iteration sends every user's vector to the blocks of their movies.  Those files
# stay on disk until the next checkpoint, which holds only the much fewer item vectors.
DEFAULT_CHECKPOINT_INTERVAL = 1
# ALS block counts: at least MIN_BLOCKS, one more per ROWS_PER_BLOCK training rows.
# ALS keeps a buffer for each pair of a user and an item block in every task, so
# item blocks give way where there would be more than MAX_BLOCK_PAIRS of them.
MIN_BLOCKS = 4
MAX_BLOCK_PAIRS = 1_000_000
ROWS_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class FitSettings:
    max_iter: int = FINAL_MAX_ITER
    reg: float = FINAL_REG
    seed: int = DEFAULT_SEED
    num_blocks: int | None = None
    checkpoint_interval: int = DEFAULT_CHECKPOINT_INTERVAL


def split_holdout(rows: DataFrame, train_percent: int = 60,
                  seed: int = DEFAULT_SPLIT_SEED, method: str = "pair_hash") -> DataFrame:
    """Add ``is_train``: a seeded train/holdout split, 60/40 by default.

    ``pair_hash`` (default) hashes the (user, item) pair, so every row of a
    pair lands on the same side and a holdout pair is never also a training
    pair; no shuffle is needed and the split repeats on any layout.
    ``random`` draws each row independently, as ``randomSplit`` does; it
    repeats only for the same input partitioning.
    """
    if method == "pair_hash":
        return rows.withColumn("is_train", holdout_is_train("user_id", "item_id", train_percent, seed))
    if method == "random":
        return rows.withColumn("is_train", F.rand(seed) < F.lit(train_percent / 100.0))
    raise ValueError("method must be 'pair_hash' or 'random'")


def blocks_for(n_rows: int) -> tuple[int, int]:
    """ALS user and item block counts for ``n_rows`` training rows.

    They depend only on the data size, so a fit repeats exactly on any cluster.
    User blocks grow with the data without limit, so each stays small.
    """
    users = max(MIN_BLOCKS, -(-n_rows // ROWS_PER_BLOCK))
    return users, max(MIN_BLOCKS, min(users, MAX_BLOCK_PAIRS // users))


def fit_als(train: DataFrame, rank: int, settings: FitSettings = FitSettings(),
            n_rows: int | None = None) -> ALSModel:
    """Fit ALS on rows with ``user_id, item_id, rating`` (ids narrowed to INT).

    Both block counts are ``settings.num_blocks`` or, when unset, derived from
    the number of training rows (``n_rows``, counted when not given).
    """
    checkpoint_dir(train.sparkSession)
    if settings.num_blocks:
        users = items = settings.num_blocks
    else:
        users, items = blocks_for(n_rows if n_rows is not None else train.count())
    als = ALS(rank=rank, maxIter=settings.max_iter, regParam=settings.reg,
              seed=settings.seed, numUserBlocks=users,
              numItemBlocks=items, implicitPrefs=False, nonnegative=False,
              userCol="user_id", itemCol="item_id", ratingCol="rating",
              coldStartStrategy="drop", checkpointInterval=settings.checkpoint_interval)
    return als.fit(to_interactions(train))


def fit_model(train: DataFrame, rank: int, settings: FitSettings = FitSettings(),
              n_rows: int | None = None) -> FactorModel:
    """Fit ALS on rows with ids of any size and return its vectors under those ids.

    ALS takes 32-bit ids.  Where ids exceed that, users and movies are numbered
    without gaps for the fit, and the model's vectors get their own ids back.
    """
    ids = ("user_id", "item_id")
    ends = train.agg(*[f(c) for c in ids for f in (F.min, F.max)]).first()
    if all(end is None or INT32_MIN <= end <= INT32_MAX for end in ends):
        return from_als_model(fit_als(train, rank, settings, n_rows))
    numbers = {c: numbered(train, c) for c in ids}
    rows = train
    for c in ids:
        rows = rows.join(numbers[c], c).drop(c).withColumnRenamed("number", c)
    model = from_als_model(fit_als(rows, rank, settings, n_rows))
    users, items = (factors.withColumnRenamed(c, "number").join(numbers[c], "number").select(c, "features")
                    for c, factors in zip(ids, (model.user_factors, model.item_factors)))
    return FactorModel(users, items, rank)


def evaluate(holdout: DataFrame, model: FactorModel, fail_when_empty: bool = True,
             item_bound: int | None = None) -> DataFrame:
    """One row ``rmse, n_scored, n_test`` of a model on holdout rows.

    Each holdout row counts once.  A row is scored when the model has a
    vector for both its user and its item; the others only add to
    ``n_test``.  Both counts and the error come from a single pass.
    """
    items = bounded_broadcast(model.item_factors.select(
        "item_id", F.col("features").alias("_item_vec")), bound=item_bound)
    users = model.user_factors.select("user_id", F.col("features").alias("_user_vec"))
    scored = (holdout.select("user_id", "item_id", "rating")
              .join(users, "user_id", "left").join(items, "item_id", "left")
              .select("rating", dot("_user_vec", "_item_vec", model.rank).alias("prediction")))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("prediction").alias("n_scored"),
        F.sum(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("_sse"))
    mse = F.col("_sse") / F.col("n_scored")
    if fail_when_empty:
        mse = require(F.col("n_scored") > 0, mse, "no holdout row could be scored")
    else:
        mse = F.when(F.col("n_scored") > 0, mse)
    return agg.select(F.sqrt(mse).alias("rmse"), "n_scored", "n_test")


SWEEP_ROW_SCHEMA = "position INT, rank INT, rmse DOUBLE, n_scored BIGINT, n_test BIGINT"


def rank_sweep(split_rows: DataFrame, ranks=SEARCH_RANKS,
               settings: FitSettings = FitSettings(max_iter=SEARCH_MAX_ITER, reg=SEARCH_REG),
               parallelism: int = 4, progress_dir: str | None = None) -> DataFrame:
    """Fit and evaluate one model per rank on one persisted split.

    Returns ``position, rank, rmse, n_scored, n_test, is_best``; ``is_best``
    marks the lowest RMSE, the earlier position winning a tie.  The split is
    persisted once for all ranks and released afterwards; up to
    ``parallelism`` fits run as concurrent Spark jobs.  Fits that each keep all
    cores busy run one at a time, as every fit holds its own copy of the rows.

    With ``progress_dir`` each rank's result is written there as soon as it
    is known, and ranks already recorded are not fitted again, so a search
    stopped halfway resumes with the ranks it still lacks.
    """
    spark = split_rows.sparkSession
    done = {}
    if progress_dir is not None:
        for position, rank in enumerate(ranks, start=1):
            part = f"{progress_dir.rstrip('/')}/position={position}"
            if exists(spark, f"{part}/_SUCCESS"):
                row = spark.read.schema(SWEEP_ROW_SCHEMA).parquet(part).first()
                if row is not None and row["rank"] == rank:
                    done[position] = tuple(row)
    todo = [(p, r) for p, r in enumerate(ranks, start=1) if p not in done]
    if not todo:
        return _sweep_frame(spark, [done[p] for p in sorted(done)])
    train = split_rows.where("is_train").select("user_id", "item_id", "rating") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    test = split_rows.where("NOT is_train").select("user_id", "item_id", "rating") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = train.count()

        def one(position_rank):
            position, rank = position_rank
            m = evaluate(test, fit_model(train, rank, settings, n_rows)).first()
            free_unused(spark)
            row = (position, rank, float(m["rmse"]), int(m["n_scored"]), int(m["n_test"]))
            if progress_dir is not None:
                (spark.createDataFrame([row], SWEEP_ROW_SCHEMA).coalesce(1).write.mode("overwrite")
                 .parquet(f"{progress_dir.rstrip('/')}/position={position}"))
            return row

        blocks = blocks_for(n_rows)[0]
        fills_cluster = blocks > MIN_BLOCKS and blocks >= spark.sparkContext.defaultParallelism
        at_once = 1 if fills_cluster else min(parallelism, len(todo))
        with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
            rows = list(pool.map(one, todo))
    finally:
        train.unpersist()
        test.unpersist()
    rows = sorted(rows + list(done.values()))
    return _sweep_frame(spark, rows)


def _sweep_frame(spark, rows) -> DataFrame:
    best = best_rank_row(rows)
    out = [(p, r, e, s, t, p == best[0]) for p, r, e, s, t in rows]
    return spark.createDataFrame(out, f"{SWEEP_ROW_SCHEMA}, is_best BOOLEAN")


def best_rank_row(rows, max_rmse: float | None = None):
    """The (position, rank, rmse, ...) row with the lowest finite RMSE.

    The earlier position wins a tie.  With ``max_rmse`` a winner must also be
    below it.  Raises when no rank qualifies.
    """
    ok = [r for r in rows if r[2] is not None and r[2] == r[2]
          and (max_rmse is None or r[2] < max_rmse)]
    if not ok:
        raise ValueError("no rank produced a usable RMSE")
    return min(ok, key=lambda r: (r[2], r[0]))


def best_rank(sweep: DataFrame, max_rmse: float | None = None) -> DataFrame:
    """The winning row of a sweep as a one-row DataFrame ``rank, rmse``."""
    ok = sweep.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    if max_rmse is not None:
        ok = ok.where(F.col("rmse") < F.lit(max_rmse))
    return ok.orderBy("rmse", "position").limit(1).select("rank", "rmse")


def build_model(split_rows: DataFrame, rank: int, settings: FitSettings = FitSettings()):
    """Fit on the training side and evaluate on the holdout side.

    Returns ``(FactorModel, metrics)`` where metrics is a one-row DataFrame
    ``rank, rmse, n_scored, n_test``.  The training rows are persisted once.
    """
    train = split_rows.where("is_train").select("user_id", "item_id", "rating") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_model(train, rank, settings)
        model = FactorModel(model.user_factors, model.item_factors, rank)
        metrics = evaluate(split_rows.where("NOT is_train"), model)
        row = metrics.first()
    finally:
        train.unpersist()
    spark = split_rows.sparkSession
    metrics_df = spark.createDataFrame(
        [(int(rank), float(row["rmse"]), int(row["n_scored"]), int(row["n_test"]))],
        "rank INT, rmse DOUBLE, n_scored BIGINT, n_test BIGINT")
    return model, metrics_df


def fit_factors(rows: DataFrame, rank: int, settings: FitSettings = FitSettings()) -> FactorModel:
    """Fit on all ``rows`` and return the model as factor tables.

    The rows are persisted while the block count is sized from them and the
    fit partitions them, so their lineage runs once.
    """
    train = rows.select("user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_model(train, rank, settings, train.count())
    finally:
        train.unpersist()
    return FactorModel(model.user_factors, model.item_factors, rank)
