"""Mixing the sources of a corpus towards target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import join_few, stored

#: Runs of characters other than blanks and ASCII line and tab characters.
WORD = "[^\\x20\\x09-\\x0D]+"


def _draw(seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words to take from each source: its share by weight, or ``max_epochs`` times its size.

    Sources are clamped in the order in which a rising level per unit of weight
    meets their limits; what a clamped source can't take raises the level for
    the rest.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1, F.lit(len(weights))) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _edge(sized: DataFrame, plan: DataFrame, by: str) -> DataFrame:
    """The value of ``by`` at which each source's running words pass what ``plan`` still wants.

    Adds ``edge``, the words of that value (``edge_size``) and how many of them
    are wanted (``rest``).
    """
    sums = join_few(sized.groupBy("source", by).agg(F.sum("size").alias("edge_size")).where("edge_size > 0")
                    .withColumnRenamed("source", "of"), plan, F.col("of").eqNullSafe(F.col("source")))
    before = F.sum("edge_size").over(Window.partitionBy("source").orderBy(by)) - F.col("edge_size")
    return stored(sums.withColumn("rest", F.col("rest") - before).where("rest >= 0 and rest < edge_size")
                  .select("source", F.col(by).alias("edge"), "edge_size", "rest"), "edges")


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How to take each document: the rows of ``docs`` as ``doc`` with what the mix does with them.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Sources in code point
    order, null last, get ``weights`` in turn; the mix holds as many words as
    the corpus, and no source is taken more than ``max_epochs`` times.  A source taken
    2.4 times gives every document twice, and the first 0.4 of its words in a
    seeded order once more, the last of those documents in part.

    Columns: ``size`` (words), ``source_size``, ``target``, ``whole`` (times
    the whole text is taken), ``part`` (words taken of one more copy) and
    ``taken``.  Null and empty texts have no words and take none.  Equal rows
    have the same place in the order and share alike.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("source", size.alias("size"), _draw(seed).alias("draw"))
                   .withColumn("bucket", F.shiftright("draw", 48)), "sizes")
    targets = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    words = F.round("target").cast("long")
    plan = stored(targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long").alias("whole"),
        F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0).alias("rest")), "targets")
    coarse = _edge(sized, plan.select("source", "rest"), "bucket")
    here = F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("edge"))
    near = join_few(sized, coarse.select(F.col("source").alias("of"), "edge"), here, "left_semi")
    fine = _edge(near, coarse.select("source", "rest"), "draw").withColumnRenamed("source", "of")
    plan = stored(plan.drop("rest").join(fine, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mixing-plan")

    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"), size.alias("size"), _draw(seed).alias("draw"))
    part = (F.when(F.col("edge").isNull() | (F.col("draw") > F.col("edge")), 0).when(F.col("draw") < F.col("edge"), F.col("size"))
            .otherwise(F.floor(F.col("size") * F.col("rest") / F.col("edge_size")))).cast("long")
    return (join_few(rows, plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("part", part)
            .select("doc", "size", "source_size", "target", "whole", "part", (F.col("whole") * F.col("size") + F.col("part")).alias("taken")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as ``mixing_plan`` takes it.

    A document taken in part ends after the last word taken.  Documents that the mix does
    not take are left out, and so are those without words.
    """
    plan = mixing_plan(docs, weights, max_epochs, seed)
    words = F.split("doc.text", "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])", -1)
    cut = F.array_join(F.slice(words, 1, F.col("part").cast("int")), "")
    more = (F.when(F.col("part") == 0, F.array().cast("array<string>")).when(F.col("part") == F.col("size"), F.array("doc.text")).otherwise(F.array(cut)))
    copies = F.concat(F.array_repeat("doc.text", F.col("whole").cast("int")), more)
    rows = plan.where("taken > 0").select("doc", F.explode(copies).alias("text"))
    return rows.select(*[F.col("text") if c.lower() == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
