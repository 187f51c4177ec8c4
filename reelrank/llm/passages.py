"""Removal of passages that stand earlier in the corpus, word for word.

Comparing every window of words would shuffle a row for each word.  Windows are
instead found by anchors: short runs of words that start where the word number,
modulo a period, is in a difference cover.  Wherever two equal windows lie, one
step leads both to such places, so they share an anchor there.  Only a stretch
around an anchor that occurs again is then extended to whole windows, whose
hashes tell which of them stand earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import stored
from reelrank.llm.covers import COVERS, covered
from reelrank.llm.words import Words, hashed_words, run_hashes
from reelrank.operators.joins import may_match, restrict_to_keys

KEY = ["id", "digest"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc``, with the text and the two numbers that tell documents apart."""
    return docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"),
        F.coalesce(F.xxhash64("text"), F.lit(0)).alias("digest"), F.col("text").alias("_text"))


def _rows_of_words(words: Words) -> np.ndarray:
    """For each word the number of its text."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def _anchors(size: int, period: int):
    """Find the hash and the word number of each anchor in texts that hold a whole window."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in hashed_words(batch["_text"]):
                text = _rows_of_words(words)
                at = np.arange(len(text)) - words.bounds[text]
                left = words.bounds[text + 1] - words.bounds[text] - at
                hashes = run_hashes(words.hashes, size - period + 1)
                here = np.flatnonzero((covered(at, period) & (left > size - period) & (at + left >= size))[:len(hashes)])
                rows = batch.select(KEY).take(pa.array(row + text[here]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[here].view(np.int64)), *rows.columns, pa.array(at[here].astype(np.int32))],
                    names=["hash", *KEY, "at"])
    return found


def _windows(size: int, period: int):
    """Hash the windows around repeated anchors.  Of windows that a text repeats within itself
    the first has its hash, the others have null."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch["anchors"]
            numbers = batch["number"].to_numpy()
            for row, words in hashed_words(batch["_text"]):
                n = len(words.bounds) - 1
                mine = anchors.slice(row, n)
                text = np.repeat(np.arange(n), mine.value_lengths().to_numpy())
                # Windows that hold an anchor start up to period - 1 words before it.
                change = np.zeros(len(words.hashes) + 1, np.int64)
                first, end = words.bounds[text], words.bounds[text + 1]
                place = first + mine.flatten().to_numpy()
                np.add.at(change, np.maximum(first, place - period + 1), 1)
                np.add.at(change, np.maximum(first, np.minimum(place, end - size) + 1), -1)
                start = np.flatnonzero(np.cumsum(change)[:-1] > 0)
                hashes = run_hashes(words.hashes, size)[start].view(np.int64)
                text = _rows_of_words(words)[start]
                order = np.lexsort((start, hashes, text))
                again = np.zeros(len(start), dtype=bool)
                again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes, mask=again), pa.array(numbers[row + text]),
                     pa.array((start - words.bounds[text]).astype(np.int32))], names=["hash", "number", "at"])
    return found


def _shortened(size: int):
    """Leave out the words of the windows that start at ``starts``."""
    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in hashed_words(batch["_text"]):
                n = len(words.bounds) - 1
                starts = batch["starts"].slice(row, n)
                text = np.repeat(np.arange(n), np.nan_to_num(starts.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
                place = words.bounds[text] + starts.flatten().to_numpy()
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, place, 1)
                np.add.at(change, place + size, -1)
                kept = np.cumsum(change)[:-1] == 0
                sizes = np.diff(words.bounds)
                n_kept = np.diff(np.concatenate(([0], np.cumsum(kept)))[words.bounds])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(row, n), words.texts(kept), pa.array(sizes), pa.array(sizes - n_kept)],
                    names=["doc", "left", "n_words", "n_removed"])
    return left


def repeated_windows(keyed: DataFrame, size: int, period: int) -> DataFrame:
    """Per document the ``starts`` of windows whose words stand earlier in the corpus."""
    texts = keyed.select(*KEY, "_text")
    anchors = texts.mapInArrow(_anchors(size, period), "hash long, id long, digest long, at int")
    again = stored(anchors.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-anchors")
    places = restrict_to_keys(anchors, again, "hash").groupBy(*KEY).agg(F.collect_set("at").alias("anchors"))
    # Numbered in the order of documents, so that one number tells which of two comes first.
    places = stored(places.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
                    .withColumn("number", F.monotonically_increasing_id()), "anchor-places")
    around = may_match(texts, places, KEY).where("may_match").join(places, KEY).select("_text", "anchors", "number")
    windows = stored(around.mapInArrow(_windows(size, period), "hash long, number long, at int"), "windows")
    first = (windows.where("hash is not null").groupBy("hash").agg(F.min("number").alias("first"), F.max("number").alias("last"))
             .where("first < last").select("hash", "first"))
    first = stored(first, "first-windows")  # read anew, so that the join can split a window with very many copies
    later = windows.join(first, "hash").where("number > first").select("number", "at")
    starts = (later.unionByName(windows.where("hash is null").select("number", "at"))
              .groupBy("number").agg(F.collect_set("at").alias("starts")))
    return stored(starts.join(places.select(*KEY, "number"), "number").select(*KEY, "starts"), "repeated-windows")


def drop_repeated_passages(docs: DataFrame, size: int = 20, period: int = 13) -> DataFrame:
    """Delete every word that lies in a repeated window of ``size`` words.

    A window is repeated if its words also start earlier: in a document with a
    smaller ``doc_id``, or further ahead in the same one.  All windows are judged on
    the texts as they came in.  ``docs`` needs ``doc_id`` and ``text``; its rows come
    back with the words that are left joined by one space, ``n_words`` (before)
    and ``n_removed``; columns of these names are replaced.

    A document without id counts as smallest.  Of different texts under one id, the
    one with the smaller hash comes first; rows equal in id and text are one document
    stored twice and get the same result.  A null text has no words and stays null.
    ``period`` is one of ``covers.COVERS``, at most ``size``.
    """
    if period not in COVERS or period > size:
        raise ValueError(f"period must be one of {sorted(COVERS)} and at most {size}")
    keyed = _keyed(docs)
    starts = repeated_windows(keyed, size, period)
    marked = may_match(keyed, starts, KEY)
    rows = marked.where("may_match").join(starts, KEY, "left").select("doc", "_text", "starts").unionByName(
        marked.where("not may_match").select("doc", "_text", F.lit(None).cast("array<int>").alias("starts")))
    schema = rows.select("doc").schema.add("left", "string").add("n_words", "long").add("n_removed", "long")
    rows = rows.mapInArrow(_shortened(size), schema)
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    text = F.when(F.col("doc.text").isNotNull(), F.col("left")).alias("text")
    return rows.select(*[text if c.lower() == "text" else F.col(f"doc.`{c}`") for c in kept], "n_words", "n_removed")
