"""Removal of repeated runs of lines.

A corpus is a set of line sequences.  Lines that occur once cannot be part of
a repeated run, so only stretches of repeated lines are looked at.  Their
suffixes are sorted by prefix doubling: rank 0 orders suffixes by their first
line, and ranks over 1, 2, 4, ... lines follow from pairs of the rank before.
Suffixes that share a prefix stand side by side in that order and form an
interval, which the ranks of the prefix's two ends name.  An interval whose
common prefix holds enough words is a repeated run: its first place stays and
its later places are deleted.

A run that is long enough is covered by the shortest long-enough runs that
start or end at each of its lines.  Doubling stops when the ranks reach the
longest of those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import join_few, stored

DOC = ["id", "digest"]


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines with words that occur more than once, with a sorted line number ``rank``."""
    numbered = F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    lines = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"),
        F.posexplode(F.filter(numbered, lambda x: x["line"].rlike("\\S"))).alias("seq", "x"))
    lines = stored(lines.select(
        *DOC, "seq", "x.line_no", F.xxhash64("x.line").alias("h1"), F.xxhash64(F.lit(1), "x.line").alias("h2"),
        F.regexp_count("x.line", F.lit("\\S+")).cast("long").alias("words")), "lines")
    repeated = lines.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1").select("h1", "h2")
    return lines.join(_ranked(repeated, ["h1", "h2"]), ["h1", "h2"]).select(*DOC, "seq", "line_no", "words", "rank")


def _ranked(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Number distinct rows in their sorted order; numbers may have gaps."""
    ordered = distinct.repartitionByRange(*by).sortWithinPartitions(*by)
    return stored(ordered.select(*by, F.monotonically_increasing_id().alias("rank")), "ranks")


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Adjoining repeated lines that together hold ``min_words`` words, each
    line with the shortest long-enough run that starts there and that ends there."""
    doc = Window.partitionBy(*DOC).orderBy("seq")
    lines = (lines.repartition(*DOC).dropDuplicates([*DOC, "seq"])
             .withColumn("stretch", F.col("seq") - F.row_number().over(doc)))
    stretch = Window.partitionBy(*DOC, "stretch")
    lines = (lines.withColumn("total", F.sum("words").over(stretch)).where(F.col("total") >= min_words)
             .withColumn("after", F.sum("words").over(stretch.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("before", F.col("after") - F.col("words")))
    ahead = stretch.orderBy("before").rangeBetween(0, min_words - 1)
    behind = stretch.orderBy("after").rangeBetween(1 - min_words, 0)

    def run(fits: Column, frame, first: Column, start: Column, end: Column) -> Column:
        return F.when(fits, F.struct(first.alias("seq"), F.count("*").over(frame).alias("size"),
                                     start.alias("start"), end.alias("end")))

    return lines.select(
        *DOC, "stretch", "seq", "rank",
        run(F.col("total") - F.col("before") >= min_words, ahead, F.col("seq"),
            F.col("line_no"), F.last("line_no").over(ahead)).alias("ahead"),
        run(F.col("after") >= min_words, behind, F.first("seq").over(behind),
            F.first("line_no").over(behind), F.col("line_no")).alias("behind"))


def _later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines (``start`` to ``end``) that have an equal run before them."""
    lines = stored(_stretches(lines, min_words), "stretches")
    runs = stored(lines.select(*DOC, F.explode(F.array("ahead", "behind")).alias("run"))
                  .where("run is not null").select(*DOC, "run.*").distinct(), "runs")
    longest = runs.agg(F.max("size")).first()[0] or 0
    ranks, named, reach = lines.select(*DOC, "stretch", "seq", "rank"), None, 1
    while reach <= longest:
        of_size = runs.where(F.col("size").between(reach, 2 * reach - 1))
        at = ranks.select(*DOC, "seq", F.col("rank"))
        found = of_size.join(at.withColumnRenamed("rank", "head"), [*DOC, "seq"])
        if reach > 1:
            found = (found.withColumn("first", F.col("seq")).withColumn("seq", F.col("seq") + F.col("size") - reach)
                     .join(at.withColumnRenamed("rank", "tail"), [*DOC, "seq"])
                     .withColumn("seq", F.col("first")).drop("first"))
        else:
            found = found.withColumn("tail", F.col("head"))
        found = found.select(*DOC, "seq", "size", "start", "end", "head", "tail")
        named = found if named is None else named.unionByName(found)
        reach *= 2
        if reach <= longest:
            ranks = _doubled(ranks, reach // 2)
    if named is None:
        return runs.select(*DOC, "start", "end")
    named = stored(named, "named-runs")
    place = F.struct(*DOC, "seq")
    first = named.groupBy("size", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (named.join(first, ["size", "head", "tail"]).where(place > F.col("first"))
            .select(*DOC, "start", "end"))


def _doubled(ranks: DataFrame, reach: int) -> DataFrame:
    """Ranks over ``2 * reach`` lines from ranks over ``reach`` lines."""
    order = Window.partitionBy(*DOC, "stretch").orderBy("seq")
    pairs = stored(ranks.withColumnRenamed("rank", "head").withColumn("tail", F.lead("head", reach).over(order))
                   .where("tail is not null"), "pairs")
    order = _ranked(pairs.select("head", "tail").distinct(), ["head", "tail"])
    return stored(pairs.join(order, ["head", "tail"]).select(*DOC, "stretch", "seq", "rank"), "suffixes")


def _merged(runs: DataFrame) -> DataFrame:
    """Per document one sorted list of runs that do not overlap."""
    order = Window.partitionBy(*DOC).orderBy("start", "end")
    seen = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("new", F.when(seen >= F.col("start"), 0).otherwise(1))
    runs = runs.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(*DOC, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs")))


def _without(lines: Column, runs: Column) -> Column:
    """``lines`` but for the sorted ``runs``, in time linear in their number."""
    def kept(x: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), F.transform(x["runs"], lambda r: r["end"]))
        starts = F.concat(F.transform(x["runs"], lambda r: r["start"]), F.array(F.size(x["lines"])))
        gaps = F.arrays_zip(ends.alias("a"), starts.alias("b"))
        return F.flatten(F.transform(gaps, lambda g: F.slice(x["lines"], g["a"] + 2, g["b"] - g["a"] - 1)))
    return F.transform(F.array(F.struct(lines.alias("lines"), runs.alias("runs"))), kept)[0]


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of runs of whole lines that hold ``min_words`` words or more.

    ``docs`` needs ``doc_id`` and ``text``.  Its rows come back with the text
    that is left, ``n_lines`` (before), ``n_dropped`` and ``dropped_runs``
    (first and last line of each, from 0); columns of these names are
    replaced.  A run may occur again in another document or in the same one.
    The copy in the smallest ``doc_id`` stays (one without id counts as
    smallest), and at least one copy of every line stays.  Lines without words
    are not compared and go with a run that encloses them.  Rows equal in
    ``doc_id`` and text are one document stored twice and get the same result.
    Null and empty texts stay as they are.
    """
    runs = stored(_merged(_later_copies(_repeated_lines(docs), min_words)), "dropped-lines")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))
    same = rows["id"].eqNullSafe(runs["id"]) & (rows["digest"] == runs["digest"])
    size = runs.agg(F.sum(F.size("runs"))).first()[0] or 0
    joined = join_few(rows, runs, same, "left", size).select("doc", "runs")
    lines = F.split("doc.text", "\n", -1)
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(F.array_join(_without(lines, F.col("runs")), "\n"))
    added = {
        "text": text, "n_lines": F.coalesce(F.size(lines), F.lit(0)),
        "n_dropped": F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"] + 1), F.lit(0)),
        "dropped_runs": F.coalesce("runs", F.array().cast("array<struct<start:int,end:int>>"))}
    kept = [c for c in docs.columns if c.lower() not in added]
    order = [c if c in kept else "text" for c in docs.columns if c in kept or c.lower() == "text"]
    return joined.select(*[F.col(f"doc.`{c}`") if c != "text" else added["text"].alias("text") for c in order],
                         *[added[c].alias(c) for c in ("n_lines", "n_dropped", "dropped_runs")])
