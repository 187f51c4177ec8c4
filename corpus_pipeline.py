"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the columns of the ``documents`` table; the last returns the
packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import documents, stored
from reelrank.llm.lines import drop_repeated_lines
from reelrank.llm.mixture import mix_sources
from reelrank.llm.near_copies import one_of_each
from reelrank.llm.packing import pack_documents
from reelrank.llm.queries import score_toxicity, tokenizer_path


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` as long as the text now is."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return score_toxicity(spark, docs, data_dir).where("not toxic").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete repeated line runs, and documents of which nothing else is left."""
    left = drop_repeated_lines(docs).where("n_dropped = 0 or text rlike '\\\\S'")
    return _recounted(left, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return one_of_each(docs, words=5, percent=80).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for, three times at most."""
    return _recounted(mix_sources(docs, weights=(1, 2, 3), max_epochs=3), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path(), size=1024, end=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
