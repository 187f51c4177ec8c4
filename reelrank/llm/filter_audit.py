"""Which document filters overlap, and what each order of them removes.

Documents arrive as a stream of files.  Four filters judge a text by itself.  The
fifth rejects later copies of a text, and which copy is the first can change while files
arrive: state per text keeps the smallest id seen.  When a smaller one comes, the
judgement of the earlier first copy is taken back and counted again as that of a copy.
The stream thus puts out corrections to counters per part of the corpus and set of
failed filters; each batch replaces its own file of corrections when it is repeated.
Everything the audit reports follows from the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.llm.common import stored
from reelrank.session import is_dir, work_path

WORD = "[^\\x20\\x09-\\x0D]+"
#: The filters' letters; a document's failures are a number with one bit for each.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
COUNTERS = "part string, failed int, good boolean, toxic boolean, n long"
SEEN = "h1 long, h2 long, doc_id long, part string, failed int, good boolean, toxic boolean, n long, copies long"
#: What the state holds of each text's first copy.  Pandas forgets the types of empty columns.
FIRSTS = {"h1": "int64", "h2": "int64", "doc_id": "int64", "part": "object", "failed": "int64", "good": "bool", "toxic": "bool", "n": "int64"}
#: Texts whose state is kept and updated together.
SHARD_TEXTS = 1000


def failures(text: Column) -> Column:
    """Bits of the filters that judge a text by itself: under 200 words (A), under half of them
    different (B), over 2% capitals (C), special characters (D)."""
    def judged(words: Column) -> Column:
        n = F.size(words)
        return F.when(n < 200, 1).otherwise(0) + F.when(100 * F.size(F.array_distinct(words)) < 50 * n, 2).otherwise(0)

    by_words = F.transform(F.array(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), judged)[0]
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return (by_words + F.when(100 * capitals > 2 * F.length(text), 4).otherwise(0)
            + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all equal texts of a batch that are counted alike: how many have the smallest id, and how many
    another.  A text that fills a third of the corpus so reaches its state in few rows."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        keys = [c for c in rows.column_names if c != "doc_id"]
        by_id = rows.group_by([*keys, "doc_id"]).aggregate([([], "count_all")])
        least = by_id.group_by(keys).aggregate([("doc_id", "min"), ("count_all", "sum")])
        first = by_id.join(least, [*keys, "doc_id"], [*keys, "doc_id_min"], "inner")
        copies = pa.compute.subtract(first["count_all_sum"], first["count_all"])
        out = pa.table([*[first[c] for c in ("h1", "h2", "doc_id", "part", "failed", "good", "toxic", "count_all")], copies],
                       names=["h1", "h2", "doc_id", "part", "failed", "good", "toxic", "n", "copies"])
        yield from out.combine_chunks().to_batches()


def _corrected(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Corrections to the counters by new copies of the texts of one shard; the state holds each text's first copy."""
    rows = pd.concat(batches, ignore_index=True).astype({**FIRSTS, "copies": "int64"})
    new = rows.drop(columns=["shard", "copies"]).assign(new=True)
    if state.exists:
        columns = dict(zip(FIRSTS, state.get))
        new = pd.concat([pd.DataFrame(columns).astype(FIRSTS).assign(new=False), new], ignore_index=True)
    first = new["doc_id"] == new.groupby(["h1", "h2"])["doc_id"].transform("min")
    state.update(tuple(new.loc[first, c].tolist() for c in FIRSTS))
    counted, copy = ["part", "failed", "good", "toxic", "n"], {"failed": lambda t: t["failed"] | COPY}
    outdone = new.loc[~first & ~new["new"], counted]
    yield pd.concat([
        new.loc[first & new["new"], counted], new.loc[~first, counted].assign(**copy), outdone.assign(n=-outdone["n"]),
        rows.loc[rows["copies"] > 0].assign(n=lambda t: t["copies"])[counted].assign(**copy)]).groupby(counted[:-1], as_index=False).sum()


def count_failures(docs: DataFrame, labels: DataFrame, path: str, checkpoint: str, shards: int) -> None:
    """Run the stream ``docs`` over all files there are, adding corrections to the counters in ``path``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``good`` and ``toxic`` once for each id.
    The texts' state is kept in so many ``shards``.  Called again with the same folders and shards, it reads only new files.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"), failures(text).alias("failed"))
    judged = judged.join(labels, "doc_id", "left").select(
        "h1", "h2", "doc_id", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    gathered = judged.where("doc_id is not null").mapInArrow(_gathered, SEEN)
    corrections = gathered.withColumn("shard", F.pmod("h1", F.lit(shards))).groupBy("shard").applyInPandasWithState(
        _corrected, COUNTERS, "h1 array<long>, h2 array<long>, doc_id array<long>, part array<string>, failed array<int>, "
        "good array<boolean>, toxic array<boolean>, n array<long>", "append", GroupStateTimeout.NoTimeout)
    # No id is smaller than a missing one, and it is smaller than none: never a copy, nor the first.
    without_id = judged.where("doc_id is null").select("part", "failed", "good", "toxic", F.lit(1).cast("long").alias("n"))

    def write(batch: DataFrame, number: int) -> None:
        sums = batch.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
        sums.write.mode("overwrite").parquet(f"{path}/batch={number}")

    stream = corrections.unionByName(without_id).writeStream.foreachBatch(write)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def interactions(counters: DataFrame) -> DataFrame:
    """For each part, order of the filters and step, what the counters say.

    ``kept`` passed all filters up to the step; ``removed`` fell to its filter; ``redundant`` fail it but were gone
    already; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are removed documents with
    that label; ``shapley`` is what the filter removes, summed up over all orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = F.explode(F.array(*map(F.lit, orders))).alias("filter_order")
    rows = counters.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"))
    rows = rows.select("*", steps).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bit(place: Column) -> Column:
        letter = F.substring("filter_order", place, F.lit(1))
        return F.element_at(F.create_map(*[F.lit(x) for i, f in enumerate(FILTERS) for x in (f, 1 << i)]), letter)

    this = bit(F.col("step"))
    earlier = F.aggregate(F.sequence(F.lit(0), F.col("step") - 1), F.lit(0),
                          lambda bits, i: bits + F.when(i > 0, bit(i)).otherwise(0))
    rows = rows.withColumn("this", this).withColumn("fails", F.col("failed").bitwiseAND(F.col("this")) > 0).withColumn(
        "gone", F.col("failed").bitwiseAND(earlier) > 0)

    def count(which: Column, n: str = "n") -> Column:
        return F.sum(F.when(which, F.col(n)).otherwise(0)).cast("long")

    removed = F.col("fails") & ~F.col("gone")
    table = rows.groupBy("part", "filter_order", "step", "this").agg(
        count(~F.col("fails") & ~F.col("gone")).alias("kept"), count(removed).alias("removed"),
        count(F.col("fails") & F.col("gone")).alias("redundant"), count(F.col("failed") == F.col("this")).alias("unique_fails"),
        count(removed, "n_good").alias("good_lost"), count(removed, "n_toxic").alias("toxic_lost"))
    shapley = table.groupBy("part", "this").agg(F.sum("removed").alias("shapley"))
    return table.join(shapley, ["part", "this"]).drop("this")


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, files_per_batch: int = 8) -> DataFrame:
    """Stream the Parquet table ``path`` through the filters and report how they interact.

    The table needs ``doc_id``, ``text`` and ``source``, and is a folder of files or one file.  ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; a document labelled twice counts as good or toxic if any label says so.
    Returns 600 rows for each ``part``, a source (null: an empty string): see ``interactions``.

    A null text counts as empty.  Rows that share text and id are one document stored twice: neither
    is a copy of the other.  A document without id is never a copy.  An empty table gives no rows.
    """
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch)
    parent, _, name = path.rstrip("/").rpartition("/")
    docs = reader.parquet(path) if is_dir(spark, path) else reader.option("pathGlobFilter", name).parquet(parent)
    labels = stored(labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")), "document-labels")
    counters = work_path(spark, "filter-counters")
    spark.createDataFrame([], COUNTERS).write.parquet(f"{counters}/batch=-1")
    count_failures(docs, labels, counters, work_path(spark, "filter-audit"), 1 + table.count() // SHARD_TEXTS)
    return interactions(spark.read.schema(COUNTERS).parquet(counters))
