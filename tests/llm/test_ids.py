"""Ids, repeated rows and uneven labels in the corpus operators and the pipeline's stages, on made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm.language import fit_language_model, identify_language
from reelrank.llm.near_copies import one_of_each
from reelrank.llm.toxicity import fit_toxicity_model, toxicity

LARGE = 1152921504606846977


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(40)]


def test_large_ids_next_to_missing_ones(spark, texts):
    ids = [LARGE, None, LARGE + 2, LARGE + 3, None]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, lang string, Score int").coalesce(1)
    known = identify_language(table, fit_language_model(table))
    assert sorted(r.doc_id or 0 for r in known.collect()) == sorted(i or 0 for i in ids)
    labels = spark.createDataFrame([(LARGE, 1), (LARGE + 2, 0), (LARGE + 2, 1), (LARGE + 3, 0)], "doc_id long, toxic int")
    judged = toxicity(table, fit_toxicity_model(table, labels, ["toxic"]))
    assert sorted(r.doc_id or 0 for r in judged.collect()) == sorted(i or 0 for i in ids)


def test_no_unique_text_is_lost_with_a_copy(spark, texts):
    near = texts[0].rsplit(" ", 1)[0] + " other"
    rows = [(1, texts[0]), (2, near), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[3]), (None, texts[4]),
            (None, near), (LARGE, texts[5]), (LARGE + 1, texts[5]), (7, ""), (8, None), (9, "")]
    table = spark.createDataFrame([(i, t, "r") for i, t in rows], "doc_id long, text string, row string")
    kept = sorted(((r.doc_id or 0, r.text or "") for r in one_of_each(table.repartition(3)).collect()))
    assert kept == sorted([(1, texts[0]), (2, texts[1]), (3, texts[2]), (0, texts[3]), (0, texts[4]), (LARGE, texts[5]), (7, ""), (8, ""), (9, "")])


def test_a_language_with_few_labels_has_no_advantage(spark):
    rng = random.Random(5)
    first, second = (["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)] for n in (20_000, 300))
    common = [("first", " ".join(rng.choices(first, k=60))) for _ in range(3300)]
    rare = [("second", " ".join(rng.choices(second, k=150))) for _ in range(103)]
    learn = spark.createDataFrame(common[:3000] + rare[:3], "lang string, text string")
    asked = spark.createDataFrame(common[3000:] + rare[3:], "lang string, text string")
    found = identify_language(asked, fit_language_model(learn)).groupBy("lang").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).collect()
    assert all(r.right > 0.95 for r in found) and len(found) == 2
    odd = spark.createDataFrame([("½ ² 12",), ("",), (None,)], "text string")
    assert {r.lang_pred for r in identify_language(odd, fit_language_model(learn)).collect()} == {"und"}
