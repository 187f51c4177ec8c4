"""Corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.common import documents
from reelrank.llm.components import components
from reelrank.llm.fingerprints import as_text, fingerprint_vector, joined, likeness, removed
from reelrank.llm.language import fit_language_model, identify_language
from reelrank.llm.licences import scan_licences
from reelrank.llm.lines import drop_repeated_lines
from reelrank.llm.mixture import mix_sources, mixing_plan
from reelrank.llm.near_copies import near_copies, one_of_each
from reelrank.llm.neighbours import PrunedGraph, nearest_neighbours
from reelrank.llm.packing import pack_documents
from reelrank.llm.pseudonyms import pseudonymize
from reelrank.llm.queries import packed_documents, tokenizer_path
from reelrank.llm.toxicity import fit_toxicity_model, toxicity

DOCS = "doc_id long, text string, lang string, source string, size long"


def docs(spark, rows):
    """A documents table; its column ``size`` clashes with a name that operators use."""
    return spark.createDataFrame([(i, t, None, s, 7) for i, t, s in rows], DOCS).repartition(3)


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


ODD = [(1, None, "a"), (2, "", None), (None, "no id", "b"), (3, " \n\t", "a"), (4, "x", "b"), (4, "x", "b")]


def test_components_follow_chains_to_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 200), (300, 200), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 100: 100, 200: 100, 300: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_later_copies_of_line_runs_go(spark):
    long, a, b, c = words(1, 60), words(2, 20), words(3, 20), words(4, 20)
    rows = docs(spark, [(10, f"{long}\nown", "s"), (11, f"x\n{long}\ny", "s"), (12, f"{a}\n{b}\n{c}", "s"),
                        (13, f"p\n{a}\n\n{b}\n{c}\nq", "s"), (14, f"{a}\nz\n{b}", "s"), *ODD])
    found = {r.doc_id: r for r in drop_repeated_lines(rows).collect()}
    assert found[10].text == f"{long}\nown" and found[11].text == "x\ny"
    assert found[13].text == "p\nq" and found[13].n_dropped == 4 and found[13].size == 7
    assert found[12].n_dropped == found[14].n_dropped == 0
    assert found[1].text is None and found[2].text == "" and found[3].text == " \n\t"
    assert drop_repeated_lines(docs(spark, [])).count() == 0


def _components(rows, size, percent):
    sets = []
    for _, text, _ in rows:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {(rows[i][0], len(s), rows[top(i)][0]) for i, s in enumerate(sets)}


def test_near_copies_equal_all_pairs(spark):
    rng, rows = random.Random(5), []
    for base in range(12):
        text = words(base, 80).split()
        for _ in range(14):
            new = [w if rng.random() > 0.02 else f"w{rng.random()}" for w in text]
            rows.append((len(rows), " ".join(new), "s"))
    rows += [(900, "A b", "s"), (901, "a  B", "s"), (902, None, "s"), (903, "", "s")]
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_copies(docs(spark, rows), 4, 85).collect()}
    expected = _components(rows, 4, 85)
    assert found == expected and 12 < len({x[2] for x in expected}) < 160
    kept = {r.doc_id for r in one_of_each(docs(spark, rows), 4, 85).collect()}
    assert kept == {x[2] for x in expected}
    assert near_copies(docs(spark, ODD), 4, 85).count() == len(ODD)
    assert near_copies(docs(spark, []), 4, 85).count() == 0


def test_mixture_meets_its_targets(spark):
    rows = [(i, words(i, 5 + i % 40), s) for i, s in enumerate(["a"] * 300 + ["b"] * 60 + ["c"] * 20 + [None] * 9)]
    plan = mixing_plan(docs(spark, rows)).select("doc.doc_id", "doc.source", *["size", "source_size", "target", "taken"]).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in plan:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * sizes[s] for s in sizes)
    assert target["b"] == 3 * sizes["b"] and target["c"] == 3 * sizes["c"]
    texts = mix_sources(docs(spark, rows))
    assert texts.columns == ["doc_id", "text", "lang", "source", "size"]
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(taken.values())
    assert mixing_plan(docs(spark, ODD)).count() == len(ODD) and mix_sources(docs(spark, [])).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    letters = {"xx": "aeioumn", "yy": "bcdfgrt"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(12)), lang, None, 1)
            for i, lang in enumerate(["xx", "yy"] * 60)]
    table = spark.createDataFrame(rows, DOCS)
    found = identify_language(table, fit_language_model(table.where("doc_id < 60"))).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = identify_language(docs(spark, ODD), fit_language_model(table)).collect()
    assert Counter(r.lang_pred == "und" for r in odd)[True] == 3
    assert {r.lang_pred for r in identify_language(table, fit_language_model(table.limit(0))).collect()} == {"und"}


def test_fingerprints_add_up(spark):
    a, b, c = F.lit("One. Two\nthree"), F.lit("three\nOne. Two"), F.lit("three")
    va, vb, vc = map(fingerprint_vector, (a, b, c))
    row = spark.range(1).select(
        (va == vb).alias("order"), (removed(va, vc) == fingerprint_vector(F.lit("One. Two"))).alias("less"),
        (joined(vc, fingerprint_vector(F.lit("One. Two"))) == va).alias("more"), (va == vc).alias("other"),
        (as_text(fingerprint_vector(F.lit(None).cast("string"))) == as_text(fingerprint_vector(F.lit("")))).alias("null")).first()
    assert row.order and row.less and row.more and row.null and not row.other
    text = ". ".join(words(i, 6) for i in range(60))
    pair = spark.createDataFrame([(text, text[:len(text) // 2], words(99, 300))], "a string, b string, c string")
    near = pair.select(likeness(fingerprint_vector(F.col("a")), fingerprint_vector(F.col("b"))).alias("half"),
                       likeness(fingerprint_vector(F.col("a")), fingerprint_vector(F.col("c"))).alias("none")).first()
    assert near.half > 0.4 > 0.3 > near.none


def test_blank_and_repeated_lines_in_fingerprints(spark):
    def spaced(seed):
        return "\n\n".join(words(seed + i, 6) for i in range(40))
    pairs = [(spaced(1000), spaced(2000)), ("again\n" * 12000, "again\n" * 6000), ("a\n\nb", "a\nb"), ("a\n\nb", "b\n\na"),
             ("\u3042\u3002\u3044\u3002\u3046\u3002\u3048", "\u3042\u3002\u3044\u3002\u3046\u3002\u304a")]
    a, b = fingerprint_vector(F.col("a")), fingerprint_vector(F.col("b"))
    apart, again, blank, order, marks = spark.createDataFrame(pairs, "a string, b string").coalesce(1).select(
        likeness(a, b).alias("near"), (as_text(a) == as_text(b)).alias("same")).collect()
    assert apart.near < 0.3 and again.near > 0.95 and not again.same
    assert blank.near > 0.95 and not blank.same and order.same and marks.near > 0.4


def test_licences_and_their_places(spark):
    rows = [(10, "Foo CC-BY 4.0; All Rights\nReserved. cc by", "s"), (11, "accc by cc é by", "s"),
            (12, "Released under the MIT License.", "s"), (13, "the GNU General Public License, version 3", "s"), *ODD]
    found = {r.doc_id: r for r in scan_licences(docs(spark, rows)).collect()}
    assert (found[10].n_base, found[10].first_word, found[10].last_word, found[10].base_labels) == (3, 1, 8, "cc-by,reserved")
    assert found[11].labels == "" and found[11].first_word is None and found[12].labels == "mit"
    assert found[13].labels == "gpl,gpl-3" and found[1].n_words == 0
    assert scan_licences(docs(spark, [])).count() == 0


def test_licences_in_common_forms(spark):
    forms = {"Apache License 2.0": "apache-2.0", "BSD 3-Clause License": "bsd", "// SPDX-License-Identifier: MIT": "mit",
             "SPDX-License-Identifier: GPL-3.0-or-later": "gpl,gpl-3", "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
             "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated "
             "documentation files (the \"Software\"), to deal": "mit",
             "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided": "bsd",
             "under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3": "gpl,gpl-3",
             "a clause of version 3.0 or 2.0": ""}
    found = {r.doc_id: r for r in scan_licences(docs(spark, [(i, t, "s") for i, t in enumerate(forms)])).collect()}
    assert [found[i].labels for i in range(len(forms))] == list(forms.values())
    assert [found[i].n_base for i in range(len(forms))] == [0, 0, 0, 0, 0, 0, 0, 1, 0]


def test_pseudonyms_keep_format_and_link_values(spark):
    # All personal data here is made up for the test.
    text = "+1 (456) 555-2186, ann.7@mail.example.com 4111 1111 1111 1111 70.1.2.3 2020-02-29 2021-02-30 123-45-6789 4111111111111112"
    found = {r.doc_id: r for r in pseudonymize(docs(spark, [(10, text, "s"), (11, f"é {text}", "s"), *ODD]), "key").collect()}
    new = found[10].text
    assert found[11].text == f"é {new}" and found[10].n_replaced == 6
    assert re.sub("[0-9]", "9", re.sub("[a-z]", "a", new))[:20] == re.sub("[0-9]", "9", re.sub("[a-z]", "a", text))[:20]
    assert "2021-02-30" in new and "4111111111111112" in new
    assert not any(x in new for x in ("555-2186", "ann.7@", "4111 1111", "70.1.2.3", "2020-02-29", "123-45-6789"))
    card = [int(d) for d in re.search(r"(?:\d{4} ){3}\d{4}", new)[0].replace(" ", "")]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0
    assert found[1].text is None and pseudonymize(docs(spark, []), "key").count() == 0


def test_pseudonyms_of_phones_and_cards_in_other_forms(spark):
    # All numbers here are made up for the test.
    same = ["555-123-4567", "(555) 123-4567", "+1 555 123 4567", "+15551234567", "1-555-123-4567", "555.123.4567"]
    others = ["+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "0044 20 7946 0958", "+49 30/1234567", "01 23 45 67 89",
              "3782 822463 10005", "3782-822463-10005"]
    plain = ["01.02.2020 12:30", "3782 822463 10006", "5551234567", "1.555", "x+44123456", "000-000-0000", "2021-02-30 12"]
    rows = [(i, f"at {v}, or", "s") for i, v in enumerate(same + others + plain, 10)]
    found = {r.doc_id: r for r in pseudonymize(docs(spark, rows), "key").collect()}
    new = [found[i].text for i, _, _ in rows]
    assert new[len(same + others):] == [t for _, t, _ in rows[len(same + others):]]
    for (i, text, _), n in zip(rows[:len(same + others)], new):
        assert n != text and found[i].n_replaced == 1 and re.sub("[0-9]", "9", n) == re.sub("[0-9]", "9", text)
    assert len({re.sub("[^0-9]", "", n)[-10:] for n in new[:len(same)]}) == 1
    assert len({re.sub("[^0-9]", "", n)[-10:] for n in new[len(same):len(same) + 4]}) == 1


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, words(i, 1 + i * i % 700), "s") for i in range(10, 60)] + [(90, "a\n\n\nb  c   d \n", "s"), (91, "it's <|endoftext|> x", "s")]
    pieces = pack_documents(docs(spark, rows + ODD), path, 256).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text, _ in rows:
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 2], 0
        for k, p in enumerate(sorted(by_doc[i], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (k, at) and (p.length == 256 or k == 0)
            assert p.ids == ids[at:at + p.length]
            at += p.length
        assert at == len(ids)
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(by_sequence) <= -(-sum(p.length for p in pieces) // 256) + 2
    assert pack_documents(docs(spark, []), path).count() == 0


def test_packed_documents_sum_up_their_ids(spark, tmp_path):
    docs(spark, [(i, words(i, 900 * i), "s") for i in range(4)] + ODD).write.parquet(f"{tmp_path}/documents.parquet")
    packed = pack_documents(documents(spark, str(tmp_path)), tokenizer_path()).collect()
    expected = Counter((p.doc_id, p.piece, p.length, zlib.crc32(np.array(p.ids, "<u4").tobytes())) for p in packed)
    found = packed_documents(spark, str(tmp_path)).select("doc_id", "piece", "length", "ids_crc32").collect()
    assert Counter(map(tuple, found)) == expected and len(packed) > 10


def test_toxic_texts_are_found(spark):
    rows, labels = [], []
    for i in range(400):
        bad, junk = i % 5 == 0, i % 3 == 0
        rows.append((i, words(i % 90, 15) + (" nastyword" if bad else "") + (" spam" if junk else ""), "s"))
        labels.append((i, int(junk), int(bad)))
    labels = spark.createDataFrame([*labels, (None, 1, 1), (5000, None, 1)], "doc_id long, junk int, toxic int")
    model = fit_toxicity_model(docs(spark, rows), labels.where("doc_id < 300 or doc_id is null"), ["junk", "toxic"])
    found = toxicity(docs(spark, [*rows[300:], *((i and i + 1000, t, s) for i, t, s in ODD)]), model).collect()
    assert len(found) == 106
    assert all((r.p_toxic > 0.5) == (r.doc_id % 5 == 0) for r in found if r.doc_id and r.doc_id < 1000)


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 16)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16), (2004, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 900, 100):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(away.tolist()) if i != q)[:10]
        hits += len({i for _, i in best} & {i for _, i in found[q]})
        assert found[q] == sorted(found[q]) and len(found[q]) == 10
    assert hits >= 81 and set(found) == set(range(0, 900, 100))
    assert [i for _, i in found[100]] == list(range(101, 111))
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbour_graph_reaches_tight_groups_far_apart():
    rng = np.random.default_rng(8)
    for _ in range(60):
        groups = rng.normal(scale=1000, size=(rng.integers(1, 12), 8))
        points = np.unique(np.concatenate([g + rng.normal(scale=0.01, size=(rng.integers(1, 30), 8)) for g in groups]), axis=0)
        found, _ = PrunedGraph(points).search(points)
        best = np.argsort(((points[:, None] - points) ** 2).sum(axis=2), axis=1)[:, :10]
        hits = [len(set(f) & set(b)) / len(b) for f, b in zip(found.tolist(), best.tolist())]
        assert min((found >= 0).sum(axis=1)) >= min(len(points), 10) and np.mean(hits) > 0.97


def test_neighbour_search_measures_few_distances():
    points = np.random.default_rng(9).normal(size=(6000, 12))
    graph = PrunedGraph(points)
    graph.measured = 0
    graph.search(points[::60])
    assert graph.measured < 100 * len(points) / 4
