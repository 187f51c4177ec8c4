"""Toxicity classification with a chain of linear models.

The categories are predicted one after the other.  Each category's logistic
regression sees the words of a text and the probabilities of all categories
before it.  In training those probabilities come from models that have not
seen the text (out-of-fold), as they will in use.

Features are the presence of words and of word beginnings, so that inflected
forms of one stem count together.  They are chosen from the labelled texts by
how strongly they go with a category.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import join_few, stored, with_found

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features.
STEMS = (4, 5)
#: Words whose features a task remembers.
REMEMBERED = 400_000


@dataclass
class ToxicityModel:
    """Features by name, and for each category in turn its weights and intercept."""

    features: dict[str, int]
    categories: list[str]
    weights: list[np.ndarray]
    intercepts: list[float]


def _names(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


def _feature_counts(sample: DataFrame, categories: Sequence[str]) -> DataFrame:
    """For each word and stem the sampled texts that hold it, in all and in each category."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [sorted({n for w in set(WORDS.findall(t.lower())) for n in _names(w)}) for t in pdf["text"]]
            rows = pdf[list(categories)].assign(name=found, n=1).explode("name").dropna()
            yield rows.groupby("name", as_index=False).sum()[["name", "n", *categories]].astype({"n": "int64"})
    schema = ", ".join(["name string", "n long", *(f"`{c}` long" for c in categories)])
    counts = sample.select("text", *categories).mapInPandas(count, schema)
    return counts.groupBy("name").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in categories])


def _chosen(sample: DataFrame, categories: Sequence[str], count: int) -> dict[str, int]:
    """The features whose presence differs most between texts in and out of a category."""
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts, names = stored(_feature_counts(sample, categories).where("n >= 5"), "feature-counts"), set()
    for c in categories:
        share = totals[c] / totals["n"]
        surplus = F.abs(F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
        names |= {r["name"] for r in counts.orderBy(surplus.desc(), "name").limit(count).collect()}
    return {name: i for i, name in enumerate(sorted(names))}


class _Found(dict):
    """The feature numbers of each word met."""

    def __init__(self, features: dict[str, int]):
        super().__init__()
        self.features = features

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = found = tuple(self.features[n] for n in _names(word) if n in self.features)
        return found

    def of(self, text: str | None) -> list[int]:
        if len(self) > REMEMBERED:
            self.clear()
        return sorted({i for found in map(self.__getitem__, set(WORDS.findall((text or "").lower()))) for i in found})


def _with_presence(sample: DataFrame, features: dict[str, int], categories: Sequence[str]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = _Found(features)
        for pdf in batches:
            rows = np.zeros((len(pdf), len(features)))
            for row, text in zip(rows, pdf.pop("text")):
                row[found.of(text)] = 1
            yield pdf.assign(x=list(rows))
    schema = ", ".join([*(f"`{c}` long" for c in categories), "fold int", "x array<double>"])
    return sample.select(*categories, "fold", "text").mapInPandas(run, schema)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int = 12_000,
                       max_features: int = 300, folds: int = 3) -> ToxicityModel:
    """Fit the chain on the texts of ``docs`` that ``labels`` covers.

    ``labels`` has ``doc_id`` and a 0/1 column for each of ``categories``, in
    the order of the chain; rows with a null are left out, and a document labelled more than once is
    in each category that one of its labels names.  About ``max_rows``
    labelled rows, chosen by a hash of ``doc_id``, are used, and at most
    ``max_features`` features for each category.  A category of which the rows
    show only one value always gets that value.
    """
    labels = labels.select("doc_id", *[F.col(c).cast("long").alias(c) for c in categories]).dropna()
    labels = labels.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    rate = max_rows / max(1, labels.count())
    chosen = stored(labels.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1_000_000)) < rate * 1_000_000), "labels")
    sample = stored(join_few(docs.where("text is not null").select("doc_id", "text"), chosen, "doc_id")
                    .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int")), "labelled-texts")
    model = ToxicityModel(_chosen(sample, categories, max_features), list(categories), [], [])
    rows = stored(_with_presence(sample, model.features, categories).withColumn("before", F.array().cast("array<double>")), "presence")
    for c in categories:
        rows = rows.withColumn("features", array_to_vector(F.concat("x", "before")))

        regression = LogisticRegression(labelCol=c, regParam=1e-3, maxIter=40, standardization=False)
        share = rows.agg(F.avg(c)).first()[0] or 0.0
        if share in (0.0, 1.0) or not (model.features or model.weights):  # nothing to tell texts apart by
            model.weights.append(np.zeros(len(model.features) + len(model.weights)))
            model.intercepts.append(float(np.clip(np.log(max(share, 1e-22) / max(1 - share, 1e-22)), -50, 50)))
            rows = rows.withColumn("before", F.concat("before", F.array(F.lit(share))))
            continue
        whole = regression.fit(rows)
        model.weights.append(whole.coefficients.toArray())
        model.intercepts.append(float(whole.intercept))
        if c != categories[-1]:
            parts = [regression.fit(rows.where(F.col("fold") != k)).transform(rows.where(F.col("fold") == k)) for k in range(folds)]
            out = parts[0]
            for part in parts[1:]:
                out = out.union(part)
            rows = stored(out.withColumn("before", F.concat("before", F.array(vector_to_array("probability")[1])))
                          .select(*rows.drop("features").columns), "out-of-fold")
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``p_<category>`` for every category of the chain to the rows of ``docs``.

    The whole ``text`` is looked at.  A null or empty text has no features and
    gets each category's base probability.  Columns of these names are replaced.
    """
    shared, added = docs.sparkSession.sparkContext.broadcast(model), [f"p_{c}" for c in model.categories]

    def finder():
        chain = shared.value
        found = _Found(chain.features)

        def find(texts: list[str | None]) -> list[pa.Array]:
            out = np.zeros((len(texts), len(added)))
            for row, text in zip(out, texts):
                at = found.of(text)
                for k, (w, b) in enumerate(zip(chain.weights, chain.intercepts)):
                    z = b + w[at].sum() + w[len(chain.features):] @ row[:k]
                    row[k] = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
            return [pa.array(column) for column in out.T]
        return find
    return with_found(docs, finder, dict.fromkeys(added, "double"))
