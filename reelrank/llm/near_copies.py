"""Similarity join of documents on their word shingles, by prefix filters.

Two sets with a Jaccard similarity of at least t share one of their first
``n - ceil(t * n) + 1`` shingles in any one order of all shingles.  The join
puts rare shingles first, so that text which many documents quote hardly ever
makes a candidate, and asks for a shared prefix in several such orders.

1. Equal sets become one node.  A set with too many shingles of its own cannot
   link with anything; a fixed share of the hash space proves that for most
   documents before any whole set is kept.
2. Sets that share a prefix shingle form a group around its most central set,
   the pivot, and are compared with it.
3. Only sets that do not link with the pivot are compared with the rest of
   their group, in blocks.

So a large group of near copies costs one comparison for each copy, and no
link between different sets is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import join_few, stored
from reelrank.llm.components import components
from reelrank.llm.shingles import mix, shingle_sets
from reelrank.operators.joins import may_match

#: One in so many shingles, by hash, is counted to rule documents out.
SCREEN = 4
#: Sets of one side that a task compares at once.
BLOCK = 2000
#: Seeds of the shingle orders that follow the rarest-first order.
ORDERS = (1, 2)


def _keyed(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's shingle set, with a 64-bit key that equal sets share."""
    for grams in shingle_sets(texts, words):
        key = mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
        yield int(mix(np.array([key]))[0].astype(np.int64)), grams


def _lists(values: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))


def _shingled(docs: DataFrame, words: int, screen: int) -> DataFrame:
    """``doc_id``, set size ``n``, set ``key`` and the shingles whose hash ``screen`` divides."""
    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                keys, sizes, grams = [], [], []
                for key, found in _keyed(part.column(1), words):
                    keys.append(key)
                    sizes.append(len(found))
                    grams.append(found[found % np.uint64(screen) == 0] if screen > 1 else found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), _lists(grams)],
                    names=["doc_id", "n", "key", "grams"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, key long, grams array<long>")


def _allowed(percent: int, n: str = "n") -> Column:
    """How many shingles of a set may be missing from a set it links with."""
    return F.expr(f"{n} - ({percent} * {n} + 99) div 100")


def _linkable(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets that may link with another: ``key``, ``n`` and, rarest first, the shingles they share."""
    lone = (sets.select("key", F.explode("grams").alias("gram"))
            .groupBy("gram").agg(F.min("key").alias("key"), F.max("key").alias("other")).where("key = other")
            .groupBy("key").agg(F.count("*").alias("lone")))
    nodes = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    kept = stored(nodes.join(lone, "key", "left").where(F.coalesce("lone", F.lit(0)) <= _allowed(percent))
                  .select("doc_id", "key"), "linkable")
    texts = join_few(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), kept.select("doc_id"), "doc_id", "left_semi")
    whole = stored(join_few(_shingled(texts, words, 1), kept.select("key"), "key", "left_semi")
                   .dropDuplicates(["key"]).select("key", "n", "grams"), "whole-sets")
    grams = whole.select("key", "n", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    return stored(
        grams.join(shared, "gram").groupBy("key", "n")
        .agg(F.array_sort(F.collect_list(F.struct("df", "gram"))).alias("shared"))
        .where(F.col("n") - F.size("shared") <= _allowed(percent))
        .withColumn("shared", F.col("shared.gram")), "shared-shingles")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``prefixes``: what each order has of the shared shingles in a set's prefix."""
    length = (_allowed(percent) + 1 - F.col("n") + F.size("shared")).cast("int")

    def by_hash(seed: int) -> Column:
        drawn = F.transform("shared", lambda g: F.struct(F.xxhash64(F.lit(seed), g).alias("h"), g.alias("g")))
        return F.transform(F.array_sort(drawn), lambda x: x["g"])

    orders = [F.col("shared"), *map(by_hash, ORDERS)]
    return sets.withColumn("prefixes", F.array(*[F.slice(o, 1, length) for o in orders]))


def _groups(sets: DataFrame) -> DataFrame:
    """``pivot`` and ``key`` for all sets that share a prefix shingle with the pivot, itself included."""
    rare = F.struct(((F.col("n") - F.size("shared")) / F.col("n")).alias("own"), "key")
    tokens = stored(sets.select("key", rare.alias("rare"), F.explode(F.col("prefixes")[0]).alias("gram")), "prefix-shingles")
    pivots = (tokens.groupBy("gram").agg(F.min("rare").alias("pivot"), F.count("*").alias("n")).where("n > 1")
              .select("gram", F.col("pivot.key").alias("pivot")))
    return stored(tokens.join(pivots, "gram").select("pivot", "key").distinct(), "groups")


def _similar(common: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * common >= percent * (n + m - common)


def _with_pivot(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Every group's sets with ``linked``: whether they are as similar to the pivot as asked."""
    mine = sets.select("key", "n", "shared", "prefixes")
    other = sets.select(F.col("key").alias("pivot"), F.col("n").alias("m"), F.col("shared").alias("theirs"),
                        F.col("prefixes").alias("fronts"))
    fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    for k in range(len(ORDERS) + 1):
        fits = fits & F.arrays_overlap(F.col("prefixes")[k], F.col("fronts")[k])
    common = F.size(F.array_intersect("shared", "theirs"))
    linked = F.when(F.col("pivot") == F.col("key"), True).when(fits, _similar(common, F.col("n"), F.col("m"), percent)).otherwise(False)
    return stored(groups.join(mine, "key").join(other, "pivot").select("pivot", "key", linked.alias("linked")), "with-pivot")


def _block_links(percent: int):
    """Compare the sets of a block that missed their pivot with a block of the group."""
    def flat(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(x) for x in lists], np.int64)
        return np.concatenate([*lists, np.zeros(0, np.int64)]).astype(np.int64), sizes

    def overlap(values: np.ndarray, owner: np.ndarray, rows: int, one: np.ndarray) -> np.ndarray:
        return np.bincount(owner[np.isin(values, one)], minlength=rows)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = pdf[pdf.left], pdf[~pdf.left]
        keys, sizes = right.key.to_numpy(), right.n.to_numpy()
        values, counts = flat(right.shared)
        owner = np.repeat(np.arange(len(right)), counts)
        fronts = []
        for k in range(len(ORDERS) + 1):
            v, c = flat(right.prefixes.map(lambda p, k=k: p[k]))
            fronts.append((v, np.repeat(np.arange(len(right)), c)))
        found = []
        for row in left.itertuples():
            least = -(-percent * (row.n + sizes) // (100 + percent))
            fits = (np.minimum(len(row.shared), counts) >= least) & (keys != row.key)
            for (v, o), front in zip(fronts, row.prefixes):
                if not fits.any():
                    break
                fits &= overlap(v, o, len(right), front) > 0
            if fits.any():
                near = fits & (overlap(values, owner, len(right), row.shared) >= least)
                found += [(row.key, k) for k in keys[near].tolist()]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def _missed_links(sets: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Links of sets that do not link with their group's pivot."""
    size = compared.groupBy("pivot").agg(
        F.ceil(F.count("*") / BLOCK).alias("rights"),
        F.ceil(F.count(F.when(~F.col("linked"), 1)) / BLOCK).alias("lefts"), F.count("*").alias("members")).where("lefts > 0 and members > 2")
    rows = compared.where("key <> pivot").join(size, "pivot")
    lefts = rows.where("not linked").select(
        "pivot", "key", F.lit(True).alias("left"), F.pmod("key", "lefts").alias("i"), F.explode(F.sequence(F.lit(0), F.col("rights") - 1)).alias("j"))
    rights = rows.select(
        "pivot", "key", F.lit(False).alias("left"), F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("i"), F.pmod("key", "rights").alias("j"))
    return (lefts.unionByName(rights).join(sets.select("key", "n", "shared", "prefixes"), "key")
            .groupBy("pivot", "i", "j").applyInPandas(_block_links(percent), "a long, b long"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles are alike.

    ``docs`` needs an integer ``doc_id`` and ``text``.  Two documents link when
    their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more.  The result has one row for each row of
    ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links reach.  A text with fewer words is one shingle.  A
    text without words, or null, links with nothing, and neither does a row
    without ``doc_id``, whose ``component_id`` is null.
    """
    sets = stored(_shingled(docs, words, SCREEN), "shingled")
    known = sets.where("doc_id is not null")
    whole = stored(_prefixes(_linkable(docs, known, words, percent), percent), "prefixes")
    compared = _with_pivot(whole, _groups(whole), percent)
    links = (compared.where("linked and key <> pivot").select(F.col("key").alias("a"), F.col("pivot").alias("b"))
             .union(_missed_links(whole, compared, percent)))
    roots = components(links)
    rows = (sets.select("doc_id", "n", "key").join(roots, sets["key"] == roots["node"], "left")
            .withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "key"))))
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest ``doc_id``.

    Rows are told apart by id and text together, so different texts under one id or
    without id are judged each by itself; a row without id stays only if its group has
    none with one.  A row stored twice stays once.  Documents without words have no copies.
    """
    def known(name: str) -> Column:
        return F.xxhash64(F.lit(11), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.col("doc_id").isNull(), "text").alias(name)

    rows = stored(near_copies(docs.select(known("doc_id"), "text"), words, percent), "row-groups")
    ids = docs.select(known("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id")).distinct()
    named = rows.select(F.col("doc_id").alias("row"), "component_id").distinct().join(ids, "row")
    first = named.groupBy("component_id").agg(F.min(F.struct("id", "row"))["row"].alias("first"))
    copies = stored(named.join(first, "component_id").where("row <> first").select("row"), "copies")
    repeated = rows.groupBy(F.col("doc_id").alias("row")).agg(F.count("*").alias("n")).where("n > 1").select("row")
    marked = may_match(docs.select(F.struct("*").alias("doc"), known("row")), copies.union(repeated), "row")
    left = marked.where("may_match").join(copies, "row", "left_anti").dropDuplicates(["row"])
    return marked.where("not may_match").select("doc").union(left.select("doc")).select(
        *[F.col(f"doc.`{c}`") for c in docs.columns])
