"""The corpus jobs: each applies one operator to the whole tables of a data folder."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import documents
from reelrank.llm.filter_audit import audit_filters
from reelrank.llm.language import fit_language_model, identify_language
from reelrank.llm.licences import scan_licences
from reelrank.llm.lines import drop_repeated_lines
from reelrank.llm.loops import collapse_loops
from reelrank.llm.mixture import mixing_plan
from reelrank.llm.near_copies import near_copies
from reelrank.llm.neighbours import nearest_neighbours
from reelrank.llm.packing import pack_documents
from reelrank.llm.passages import drop_repeated_passages
from reelrank.llm.pseudonyms import pseudonymize
from reelrank.llm.toxicity import fit_toxicity_model, toxicity

#: A text is toxic from this probability on.  Held-out clean texts stay far below it.
TOXIC_FROM = 0.2


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without later copies of line runs of 50 words or more."""
    return drop_repeated_lines(documents(spark, data_dir)).drop("n_chars")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the group of those that share 85% of their four-word shingles."""
    return near_copies(documents(spark, data_dir), words=4, percent=85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weights 1, 2, 3 takes of each document."""
    return mixing_plan(documents(spark, data_dir), weights=(1, 2, 3), max_epochs=3).select(
        "doc.doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones.

    A checksum of ``doc_id`` holds out the last quarter, to measure accuracy on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = fit_language_model(docs.where("not held_out"))
    return identify_language(docs.drop("lang"), model)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in each document, and where they stand."""
    return scan_licences(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced; the session setting
    ``reelrank.pseudonym.key`` holds the key."""
    return pseudonymize(documents(spark, data_dir), spark.conf.get("reelrank.pseudonym.key", "unset")).drop("n_chars")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column, lists of token ids, as CRC32 of their little-endian 32-bit numbers."""
    for batch in batches:
        *others, ids = batch.columns
        numbers = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<i4")).cast("B")
        ends = [0, *pc.cumulative_sum(pc.list_value_length(ids).cast("int64")).to_pylist()]
        sums = pa.array([zlib.crc32(numbers[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())
        yield pa.RecordBatch.from_arrays([*others, sums], names=[*batch.schema.names[:-1], "ids_crc32"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 1,024, with a checksum of the tokens."""
    packed = pack_documents(documents(spark, data_dir), tokenizer_path(), size=1024, end=2)
    summed = packed.select("doc_id", "piece", "start", "length", "sequence_id", "offset", "ids").mapInArrow(
        _checksums, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids_crc32 long")
    return summed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def score_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with ``p_junk``, ``p_toxic`` and ``toxic``, by a chain fitted on the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn("junk", 1 - F.col("quality"))
    model = fit_toxicity_model(docs, labels, ["junk", "toxic"])
    return toxicity(docs, model).withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is junk and that it is toxic, and the decision."""
    return score_toxicity(spark, documents(spark, data_dir), data_dir).select("doc_id", "p_junk", "p_toxic", "toxic")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, among all of them."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand earlier in passages of 20 words or more, and a checksum of the rest."""
    left = drop_repeated_passages(documents(spark, data_dir), size=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def looping_texts(docs: DataFrame) -> DataFrame:
    """For each text its number of runs of repeating words, the longest one, and checksums
    of all runs and of the text that is left without them."""
    found = collapse_loops(docs)
    longest = F.array_sort("runs", lambda a, b: F.when(
        (a["length"] > b["length"]) | ((a["length"] == b["length"]) & (
            (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"])))), -1).otherwise(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", "text", "runs", F.get(longest, F.lit(0)).alias("top"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, alone and in every order."""
    found = audit_filters(spark, f"{data_dir}/documents.parquet", spark.read.parquet(f"{data_dir}/labels.parquet"))
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                        "good_lost", "toxic_lost", "shapley")
