"""Licence notices, found by a positional index of their rarest words.

Every label has several notices: full texts, headers of source files and short
forms.  A notice is a sequence of words with a mandatory key phrase.  How
rare its words are is counted over all texts.  A text is looked up by the two
rarest words of each key phrase: places of both, less their positions in the
phrase, must meet in a common start.  Only there is the whole phrase verified.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes between words: all ASCII characters but digits and letters.
_BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

_MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to
use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
software is furnished to do so subject to the following conditions the above copyright notice and this permission notice
shall be included in all copies or substantial portions of the software the software is provided as is without warranty
of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular
purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other
liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or
the use or other dealings in the software"""
_BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met 1 redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer 2 redistributions in binary form must reproduce the above copyright notice this
list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution"""
_APACHE = """licensed under the apache license version 2 0 the license you may not use this file except in compliance with
the license you may obtain a copy of the license at http www apache org licenses license 2 0"""
_GPL = """this program is free software you can redistribute it and or modify it under the terms of the gnu general public
license as published by the free software foundation either version 3 of the license or at your option any later version"""


def _short(*phrases: str) -> tuple[tuple[str, str], ...]:
    """Notices that are no more than their key phrase."""
    return tuple((phrase, phrase) for phrase in phrases)


#: Label: its notices, each as (mandatory key phrase, the whole notice that usually holds it).
NOTICES = {
    "agpl": (("affero general public license", "gnu affero general public license version 3"),
             *_short("agpl 3 0", "agpl v3", "gnu agpl", "gnu agplv3")),
    "apache-2.0": (("apache license version 2 0", "licensed under the apache license version 2 0"),
                   ("apache org licenses license 2 0", _APACHE),
                   *_short("apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache software license 2 0",
                           "license identifier apache 2 0", "mit or apache 2 0", "apache 2 0 or mit")),
    "bsd": (("bsd license", "released under the bsd license"),
            ("redistribution and use in source and binary forms with or without modification are permitted", _BSD),
            *_short("bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd", "bsd style license")),
    "cc-by": (("cc by", "licensed under cc by 4 0"),
              *_short("creative commons attribution", "creativecommons org licenses by")),
    "cc-by-nc": (("cc by nc", "licensed under cc by nc 4 0"),
                 *_short("creative commons attribution noncommercial", "creative commons attribution non commercial",
                         "creativecommons org licenses by nc")),
    "cc-by-sa": (("cc by sa", "licensed under cc by sa 4 0"),
                 *_short("creative commons attribution sharealike", "creative commons attribution share alike",
                         "creativecommons org licenses by sa")),
    "cc0": (("cc0 1 0", "released under cc0 1 0 universal"),
            *_short("creativecommons org publicdomain zero", "cc0 license")),
    "gpl": (("general public license", "this work is licensed under the gnu general public license"),
            *_short("gpl 2 0", "gpl 3 0", "gpl v2", "gpl v3", "gnu gpl", "gnu gplv2", "gnu gplv3", "gpl license")),
    "gpl-3": (("gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
              ("gnu general public license as published by the free software foundation either version 3", _GPL),
              *_short("gnu general public license v3", "gpl 3 0", "gpl v3", "gpl version 3", "gnu gplv3")),
    "lgpl": (("lesser general public license", "gnu lesser general public license version 3"),
             *_short("library general public license", "lgpl 2 1", "lgpl 3 0", "lgpl v3", "gnu lgpl")),
    "mit": (("mit license", "released under the mit license"),
            ("any person obtaining a copy of this software and associated documentation files", _MIT),
            *_short("license identifier mit", "mit or apache 2 0", "apache 2 0 or mit")),
    "mpl-2.0": (("mozilla public license", "mozilla public license version 2 0"),
                ("terms of the mozilla public license v 2 0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
                *_short("mpl 2 0")),
    "reserved": _short("all rights reserved"),
}
Notices = Mapping[str, tuple[tuple[str, str], ...]]
#: Labels whose places are counted, by the key phrase of their first notice.
BASE = ("cc-by", "gpl", "reserved")


def _words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; null has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), _BETWEEN, -1), "")


def _listed(words: list[str]) -> Column:
    """A constant array of words, as one small expression however many there are."""
    return F.split(F.lit(" ".join(words)), " ")


def rarity(docs: DataFrame, notices: Notices = NOTICES) -> dict[str, float]:
    """The inverse document frequency of each word of the notices, over all texts.

    The result has one number for each word of the notices, whatever the corpus holds.
    """
    vocabulary = sorted({w for forms in notices.values() for form in forms for text in form for w in text.split()})
    found = docs.select(F.explode(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def _rarest(phrase: list[str], idf: Mapping[str, float]) -> list[int]:
    """Positions of the two rarest words of a phrase."""
    return sorted(range(len(phrase)), key=lambda i: (-idf[phrase[i]], i))[:2]


def _starts(words: Column, places: Column, phrase: list[str], idf: Mapping[str, float]) -> Column:
    """Where ``phrase`` stands in ``words``, from the places of its two rarest words."""
    def start(i: int) -> Column:
        return F.transform(F.filter(places, lambda p: p["word"] == phrase[i]), lambda p: p["at"] - i)

    def whole(at: Column) -> Column:
        return F.when(at >= 0, F.slice(words, at + 1, len(phrase)) == _listed(phrase)).otherwise(False)
    return F.filter(F.array_intersect(*map(start, _rarest(phrase, idf))), whole)


def _match(words: Column, starts: Column, phrase: list[str], notice: list[str], idf: Mapping[str, float]) -> Column:
    """The share of a notice's words, weighted by rarity, that stands around the best place."""
    at = next((i for i in range(len(notice)) if notice[i:i + len(phrase)] == phrase), 0)
    total = sum(idf[w] for w in notice)

    shares = _listed([repr(idf[w] / total) for w in notice]).cast("array<double>")

    def share(start: Column) -> Column:
        parts = F.transform(_listed(notice), lambda w, i: F.when(F.get(words, start - at + i) == w, F.get(shares, i)).otherwise(0.0))
        return F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan_licences(docs: DataFrame, notices: Notices = NOTICES, base: tuple[str, ...] = BASE) -> DataFrame:
    """Which licence notices each text of ``docs`` (``doc_id``, ``text``) holds, and where.

    Columns: ``doc_id``; ``n_words``; ``places``, an array of label, key phrase
    and first word (from 0) for every key phrase found; ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` for the first key phrases of the labels in ``base``; all
    ``labels``; and ``score``, the largest share of a notice that was found.
    Lists of labels are sorted and joined by commas, empty without any.
    Null and empty texts have no words and no labels.
    """
    idf = rarity(docs, notices)
    forms = [(label, key.split(), notice.split()) for label, several in notices.items() for key, notice in several]
    anchors = sorted({key[i] for _, key, _ in forms for i in _rarest(key, idf)})
    # A text without the rarest word of any key phrase holds none.
    needed = sorted({key[_rarest(key, idf)[0]] for _, key, _ in forms})

    def found(words: Column) -> Column:
        """The places of all labels, and the best match."""
        at = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda p: p["word"].isin(anchors))

        def label(places: Column) -> Column:
            return F.concat(*[F.transform(_starts(words, places, key, idf), _labelled(name, words, key, notice, idf))
                              for name, key, notice in forms])
        return F.transform(F.array(at), label)[0]

    none = F.array().cast("array<struct<label:string,phrase:string,word:int,score:double>>")
    rows = docs.select("doc_id", F.transform(F.array(_words(F.col("text"))), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.when(F.arrays_overlap(words, F.array(*map(F.lit, needed))), found(words)).otherwise(none).alias("places")))[0].alias("x"))
    rows = rows.select("doc_id", "x.n_words", "x.places")
    counted = F.filter("places", lambda p: F.concat_ws(":", p["label"], p["phrase"]).isin([f"{name}:{notices[name][0][0]}" for name in base]))
    starts = F.transform(counted, lambda p: p["word"].cast("long"))

    def listed(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return rows.select(
        "doc_id", "n_words", "places", F.size(counted).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(counted).alias("base_labels"), listed(F.col("places")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0))).alias("score"))


def _labelled(name: str, words: Column, key: list[str], notice: list[str], idf: Mapping[str, float]):
    return lambda start: F.struct(F.lit(name).alias("label"), F.lit(" ".join(key)).alias("phrase"), start.cast("int").alias("word"),
                                  _match(words, F.array(start), key, notice, idf).alias("score"))
