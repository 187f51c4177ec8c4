"""Document fingerprints that add up.

Each paragraph is hashed to a wide vector of zeros and ones, and so is each of
its sentences.  A text's fingerprint is the sum of these vectors modulo 2^30 in
every component, with the number of vectors.  The order of paragraphs makes no
difference, and a paragraph is added or taken away without reading the rest of
the text.  Half of each vector is ones, so what two texts share shows in the
angle between their centred sums.  Blank lines are summed apart: they tell texts
from each other, but make none alike.

Two components lie in one long, 32 bits apart; the bits between them take the
carry, which is dropped after each addition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 30
_SHIFTS = (0, 32)
_ONES = sum(1 << s for s in _SHIFTS)
_KEEP = sum(((1 << _BITS) - 1) << s for s in _SHIFTS)
#: Independent hashes of a paragraph; each gives 64 components.
_HASHES = (1, 2)
#: Ends of sentences, and of the parts of a sentence that is longer than ``_LONG`` characters.
_SENTENCE_END, _PART_END, _LONG = "[.!?] |[\u3002\uff01\uff1f]|\n", "(?<=[\\p{P}\\p{S}]) |[\u3001\uff0c\uff1b]", 200


def _units(text: Column) -> Column:
    """Paragraphs, and their sentences with a mark that tells them apart."""
    text = F.coalesce(text, F.lit(""))
    sentences = F.flatten(F.transform(F.split(text, _SENTENCE_END, -1), lambda s: F.when(
        F.length(s) > _LONG, F.split(s, _PART_END, -1)).otherwise(F.array(s))))
    return F.concat(F.split(text, "\n", -1), F.transform(sentences, lambda s: F.concat(F.lit("\n"), s)))


def fingerprint_vector(text: Column) -> Column:
    """The fingerprint of a text (null: empty) as an array of longs.

    First the number of vectors, then the sum over blank lines, then the components.
    """
    def add(total: Column, more: Column) -> Column:
        return (total + more).bitwiseAND(F.lit(_KEEP))

    def summed(hashes: Column, shift: Column, mask: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: add(
            total, F.call_function("shiftright", h, shift).bitwiseAND(F.lit(mask))))

    def hashed(units: Column, seed: int) -> Column:
        return F.transform(units, lambda unit: F.xxhash64(F.lit(seed), unit))

    def total(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(31)), lambda shift: summed(hashes, shift, _ONES))

    def vector(units: Column) -> Column:
        written = F.filter(units, lambda u: F.trim(F.translate(u, "\n\r\t", "")) != "")
        blank = F.filter(units, lambda u: F.trim(F.translate(u, "\n\r\t", "")) == "")
        return F.struct(summed(hashed(blank, 1), F.lit(0), _KEEP).alias("blank"),
                        F.array(*[hashed(written, seed) for seed in _HASHES]).alias("hashes"))

    # Arrays of one element give a name to what is used several times.
    return F.transform(F.transform(F.array(_units(text)), vector), lambda x: F.concat(
        F.array(F.size(x["hashes"][0]).cast("long"), x["blank"]), F.flatten(F.transform(x["hashes"], total))))[0]


def joined(a: Column, b: Column) -> Column:
    """The fingerprint of two texts put together as separate paragraphs."""
    return F.concat(F.array(a[0] + b[0]), F.zip_with(
        F.slice(a, 2, 1000), F.slice(b, 2, 1000), lambda x, y: (x + y).bitwiseAND(F.lit(_KEEP))))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint that is left of ``a`` without the paragraphs of ``b``."""
    return F.concat(F.array(a[0] - b[0]), F.zip_with(
        F.slice(a, 2, 1000), F.slice(b, 2, 1000), lambda x, y: (x + (F.lit(_KEEP) - y) + F.lit(_ONES)).bitwiseAND(F.lit(_KEEP))))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def _centred(vector: Column) -> Column:
    """Every component less its expected value, twice over."""
    half = 1 << (_BITS - 1)

    def one(part: Column, count: Column) -> Column:
        return F.transform(F.array(*[F.lit(s) for s in _SHIFTS]), lambda s: (F.pmod(
            F.call_function("shiftright", part, s).bitwiseAND(F.lit((1 << _BITS) - 1)) * 2 - count + half, F.lit(2 * half)) - half).cast("double"))
    return F.flatten(F.transform(F.slice(vector, 3, 1000), lambda x: one(x, vector[0])))


def likeness(a: Column, b: Column) -> Column:
    """How much of two fingerprints' texts is shared, from 0 to 1; 1 for equal ones.

    An estimate of the cosine of the two sets of paragraphs and sentences,
    with an error of about 0.09.
    """
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def cosine(v: Column) -> Column:
        norm = F.sqrt(dot(v["a"], v["a"]) * dot(v["b"], v["b"]))
        return F.when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(v["a"], v["b"]) / norm))).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(
        F.transform(F.array(F.struct(_centred(a).alias("a"), _centred(b).alias("b"))), cosine)[0])
