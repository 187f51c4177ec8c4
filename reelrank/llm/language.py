"""Language identification by known words, with character n-grams for the rest.

A word of the model's vocabulary counts with its log frequency in each
language.  A word it lacks counts with the longest of its character n-grams
that the model knows: four characters, then three, two and one.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import with_found

#: Words: letters with their marks, such as vowel signs.  Digits of any kind are none.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST_GRAM = 4
#: Words whose scores a task remembers.
REMEMBERED = 400_000


@dataclass
class LanguageModel:
    """Per-language log frequencies of words and of character n-grams."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def score(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language, by the longest part known."""
        if (known := self.words.get(word)) is not None:
            return known
        marked = f"<{word}>"
        for size in range(LONGEST_GRAM, 0, -1):
            found = [self.grams[g] for g in (marked[i:i + size] for i in range(len(marked) - size + 1)) if g in self.grams]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), np.float32)


def _log_shares(counts: dict[str, np.ndarray], totals: np.ndarray) -> dict[str, np.ndarray]:
    """Log frequency of each key.  What a language lacks counts as half an occurrence in the largest
    one: the same in all, so that few labelled texts are no advantage."""
    least = 0.5 / max(1.0, totals.max(initial=0))
    return {k: np.log(np.maximum(n / np.maximum(totals, 1), least)).astype(np.float32) for k, n in counts.items()}


def fit_language_model(docs: DataFrame, max_docs: int = 3000, max_words: int = 200_000) -> LanguageModel:
    """Learn from the rows of ``docs`` that have ``text`` and ``lang``.

    About ``max_docs`` documents of each language are read, chosen by a hash of
    their text.  Each language keeps its most frequent words, an equal part of ``max_words``;
    so the model's size has a bound that the corpus does not change.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], {}, {})
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_docs / n))]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(pdf["text"], pdf["lang"]):
                words[lang].update(LETTERS.findall(text.lower()))
            rows = [(lang, w, n) for lang, c in words.items() for w, n in c.items()]
            yield pd.DataFrame(rows, columns=["lang", "word", "n"])
    counted = (sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word")
               .agg(F.sum("n").alias("n"))
               .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
               .where(F.col("place") <= max(1, max_words // len(sizes))).select("lang", "word", "n").collect())
    languages = sorted(sizes)
    at = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for lang, word, n in counted:
        words[word][at[lang]] += n
        marked = f"<{word}>"
        for size in range(1, LONGEST_GRAM + 1):
            for i in range(len(marked) - size + 1):
                grams[marked[i:i + size]][at[lang]] += n
    totals = [np.sum(list(counts.values()), axis=0) if counts else np.zeros(len(languages)) for counts in (words, grams)]
    return LanguageModel(languages, _log_shares({w: n for w, n in words.items() if n.sum() > 1}, totals[0]),
                         _log_shares(grams, totals[1]))


class _Scores(dict):
    """Rows of a table of word scores, filled as words turn up."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table = model, np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[len(self)] = self.model.score(word)
        self[word] = row = len(self)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = LETTERS.findall((text or "").lower())
        if not words or not self.model.languages:
            return "und", 0.0
        if len(self) > REMEMBERED:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.table[rows].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], 1 / math.fsum(np.exp(np.maximum(total - total[best], -700)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to the rows of ``docs``.

    Only ``text`` is looked at, all of it.  A null text or one without letters
    gives ``und`` and 0.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def finder():
        scores = _Scores(shared.value)

        def find(texts: list[str | None]) -> list[pa.Array]:
            languages, shares = zip(*map(scores.predict, texts)) if texts else ((), ())
            return [pa.array(languages, pa.string()), pa.array(shares, pa.float64())]
        return find
    return with_found(docs, finder, {"lang_pred": "string", "score": "double"})
