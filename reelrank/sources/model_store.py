"""Saving and loading factorization models as two factor tables.

A saved model is a folder holding ``user_factors`` (``user_id BIGINT,
features ARRAY<FLOAT>``), ``item_factors`` (``item_id BIGINT, features
ARRAY<FLOAT>``) and a one-row ``metadata`` table with the rank.  Everything is
written through Spark, so the folder can live on any shared file system, and
the float values round-trip bit for bit.  A predicted rating is the dot
product of a user's and an item's vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.tables import ITEM_FACTORS_SCHEMA, USER_FACTORS_SCHEMA


@dataclass(frozen=True)
class FactorModel:
    """A matrix-factorization model held as two DataFrames."""

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int | None = None

    def factors(self) -> DataFrame:
        """Both tables as ``side, id, features`` rows."""
        return factor_rows(self.user_factors, self.item_factors)


def factor_rows(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Union the two factor tables as ``side ('user'|'item'), id, features``."""
    users = user_factors.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
    items = item_factors.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "features")
    return users.unionByName(items)


def from_als_model(model) -> FactorModel:
    """Wrap a fitted ``pyspark.ml`` ``ALSModel`` with 64-bit ids."""
    users = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"),
                                     F.col("features").cast("array<float>").alias("features"))
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"),
                                     F.col("features").cast("array<float>").alias("features"))
    return FactorModel(users, items, model.rank)


def save_model(model: FactorModel, path: str) -> str:
    """Write the model's factor tables and metadata under ``path``."""
    base = path.rstrip("/")
    model.user_factors.select("user_id", "features").write.mode("overwrite").parquet(f"{base}/user_factors")
    model.item_factors.select("item_id", "features").write.mode("overwrite").parquet(f"{base}/item_factors")
    spark = model.user_factors.sparkSession
    rank = model.rank if model.rank is not None else -1
    (spark.createDataFrame([(int(rank),)], "rank INT")
     .coalesce(1).write.mode("overwrite").json(f"{base}/metadata"))
    return base


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Read a model written by ``save_model``."""
    base = path.rstrip("/")
    users = spark.read.schema(USER_FACTORS_SCHEMA).parquet(f"{base}/user_factors")
    items = spark.read.schema(ITEM_FACTORS_SCHEMA).parquet(f"{base}/item_factors")
    meta = spark.read.schema("rank INT").json(f"{base}/metadata").first()
    rank = meta["rank"] if meta is not None and meta["rank"] is not None and meta["rank"] > 0 else None
    return FactorModel(users, items, rank)
