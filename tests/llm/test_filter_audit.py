"""The filter audit against counts taken document by document, on made-up texts in many files."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from reelrank.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, n long"


def _expected(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    ids = defaultdict(set)
    for i, text, _ in rows:
        if i is not None:
            ids[text or ""].add(i)
    judged = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": i is not None and min(ids[text]) < i}
        judged.append((source or "", {f for f in failed if failed[f]}, i in good, i in toxic))
    table, removed_by = {}, defaultdict(int)
    for part in {j[0] for j in judged}:
        mine = [j[1:] for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order):
                before = set(order[:step])
                fell = [x for x in mine if letter in x[0] and not x[0] & before]
                removed_by[part, letter] += len(fell)
                table[part, order, step + 1] = (
                    sum(not x[0] & (before | {letter}) for x in mine), len(fell),
                    sum(letter in x[0] and bool(x[0] & before) for x in mine), sum(x[0] == {letter} for x in mine),
                    sum(x[1] for x in fell), sum(x[2] for x in fell))
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in table.items()}


@pytest.mark.parametrize("files,copies", [(1, 0), (9, 0), (9, 40)])
def test_counts_are_those_of_each_document(spark, tmp_path, files, copies):
    rng = random.Random(files)
    texts = [" ".join(rng.choices(["a", "B", "cc", "d#", "e", *map(str, range(rng.choice([5, 400])))], k=rng.choice([20, 250])))
             for _ in range(40)] + ["", "copied " * 3]
    rows = [(rng.randint(0, 10**17), rng.choice(texts + ["copied " * 3] * 20 + [None] * copies), rng.choice(["web", "books", None, ""])) for _ in range(300)]
    rows += [(None, texts[0], "web")] * 2 + [(5, None, "web"), (5, None, "web"), (5, None, None)] + rows[:10]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rows[::2]] + [(None, 1, 1)]
    path = str(tmp_path / "documents.parquet")
    table = spark.createDataFrame([(i, t, s, 1) for i, t, s in rows], DOCS)
    table.repartition(files).write.parquet(path)
    found = audit_filters(spark, path, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), files_per_batch=2)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()}
    assert got == _expected(rows, labels)


def test_an_empty_table_has_no_parts(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], DOCS).write.parquet(path)
    assert audit_filters(spark, path, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_texts_without_copies(spark, tmp_path):
    rows = [(i, f"text {i}", "web") for i in range(30)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, 1) for r in rows], DOCS).coalesce(1).write.parquet(path)
    found = audit_filters(spark, path, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert found.where("substring(filter_order, step, 1) = 'E' and removed + redundant > 0").count() == 0
    assert found.where("step = 1 and filter_order like 'A%' and removed = 30").count() == 24
