"""Pseudonyms for personal data that keep its format.

E-mail names, phone, card and social security numbers, IPv4 addresses and dates
are replaced by other values of the same format with a keyed Feistel network.
It is a permutation of each format: equal values get equal pseudonyms in every
document, and different values different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Country calling codes other than 1.
_COUNTRY = ("(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
            "|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])[0-9])")
#: A digit of a phone number and what may stand before it.
_NEXT = "(?:[ .()/-]{0,2}[0-9])"
#: What is looked for, as (kind, pattern); the first that matches counts.
KINDS = (
    ("email", "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)+"),
    ("phone", f"(?:\\+1{_NEXT}{{10}}|(?:(?<![A-Za-z0-9])\\+|(?<![0-9.-])00(?=[1-9][0-9]{{0,2}}[ (]))(?:1{_NEXT}{{10}}|{_COUNTRY}{_NEXT}{{6,12}}))(?![0-9])"),
    ("ipv4", "(?<![0-9.])[0-9]{1,3}(?:\\.[0-9]{1,3}){3}(?![0-9]|\\.[0-9])"),
    ("date", "(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"),
    ("ssn", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    ("card", "(?<![0-9-])[0-9]{4}(?:([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{1,4}|-[0-9]{6}-[0-9]{5}| [0-9]{6} [0-9]{5})(?![0-9-])"),
    # Ten digits as 3-3-4, or 9 to 12 that start with one 0 and are no day, month and year.
    ("national phone", "(?<![0-9-]|[0-9]\\.)(?:(?:1[ .-])?(?:\\([0-9]{3}\\)[ -]?|[0-9]{3}[ ./-])[0-9]{3}[ .-][0-9]{4}"
                       "|(?![0-9]{2}([./-])[0-9]{2}\\2[0-9]{4}(?![0-9]))(?=\\(?[0-9]{2,5}[ )./-])"
                       f"\\(?0[1-9]{_NEXT}{{7,10}})(?!-?[0-9])"),
)
#: The part of a phone number that stays: country code and leading zeros.
_DIALLED_FIRST = f"^(?:(?:\\+|00)(?:1|{_COUNTRY})|1(?=[^0-9]))?[^0-9]*(?:0[^0-9]*)*"
ROUNDS = 8
#: Days in 400 years are 189 * 773; the two factors are the halves of a date.
_DATE_HALVES = (189, 773)
_FIRST_DAY = "1800-01-01"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _shifted(text: Column, digest: Column) -> Column:
    """Move every letter and digit on within its own alphabet, by the bytes of ``digest``."""
    def one(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, (F.pmod(i, F.lit(15)) * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")

        def within(first: str, size: int) -> Column:
            return F.char(F.pmod(F.ascii(c) - F.lit(ord(first)) + by, F.lit(size)) + F.lit(ord(first)))
        return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                .when(c.between("A", "Z"), within("A", 26)).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), one), "")


def permuted(text: Column, key: str | Column) -> Column:
    """A keyed permutation of the texts that have letters and digits at the same places."""
    state = F.struct(F.substring(text, F.lit(1), F.floor(F.length(text) / 2).cast("int")).alias("a"),
                     F.substring(text, (F.floor(F.length(text) / 2) + 1).cast("int"), F.length(text)).alias("b"))

    def turn(s: Column, r: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), r.cast("string"), s["b"]), 256)
        return F.struct(s["b"].alias("a"), _shifted(s["a"], digest).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, turn, lambda s: F.concat(s["a"], s["b"]))


def _permuted_number(value: Column, halves: tuple[int, int], key: str) -> Column:
    """A keyed permutation of the numbers from 0 up to the product of ``halves``."""
    def digest(r: int, x: Column, size: int) -> Column:
        text = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(r)), x.cast("string")), 256)
        return F.conv(F.substring(text, 1, 12), 16, 10).cast("long") % size
    m, n = halves

    def turn(r: int):
        return lambda p: F.struct(((p["a"] + digest(r, p["b"], m)) % m).alias("a"), p["b"].alias("b"))

    def turn_back(r: int):
        return lambda p: F.struct(p["a"].alias("a"), ((p["b"] + digest(r, p["a"], n)) % n).alias("b"))

    pair = F.struct(F.floor(value / n).cast("long").alias("a"), (value % n).cast("long").alias("b"))
    for r in range(0, ROUNDS, 2):
        pair = _let(_let(pair, turn(r)), turn_back(r + 1))
    return _let(pair, lambda p: p["a"] * n + p["b"])


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number valid."""
    def add(total: Column, x: Column) -> Column:
        twice = x["d"] * 2
        return total + F.when(x["i"] % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(x["d"])
    numbered = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(F.try_to_number(d, F.lit("9")).cast("int").alias("d"), i.alias("i")))
    return F.pmod(-F.aggregate(numbered, F.lit(0), add), F.lit(10)).cast("string")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by as many others."""
    return F.array_join(F.zip_with(F.split(value, "[0-9]", -1), F.split(digits, ""),
                                   lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = _let(permuted(body, key), lambda b: F.concat(b, _check_digit(b)))
    return F.when(F.substring(digits, -1, 1) == _check_digit(body), _refilled(value, new)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The same for a number however it is written.  Its first digit stays above 0, so
    that no leading zero is added."""
    kept = F.regexp_extract(value, _DIALLED_FIRST, 0)

    def new(digits: Column) -> Column:
        rest = F.substring(digits, F.lit(2), F.length(digits))
        by = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), rest), 256), 1, 12), 16, 10).cast("long")
        first = F.pmod(F.substring(digits, 1, 1).cast("int") - 1 + by, F.lit(9)) + 1
        return _let(first.cast("string"), lambda d: F.concat(d, permuted(rest, F.concat_ws("|", F.lit(key), d))))

    def whole(parts: Column) -> Column:
        return F.when(parts["digits"] == "", value).otherwise(F.concat(parts["kept"], _refilled(parts["rest"], new(parts["digits"]))))
    rest = F.substring(value, F.length(kept) + 1, F.length(value))
    return _let(F.struct(kept.alias("kept"), rest.alias("rest"), _digits(rest).alias("digits")), whole)


def _date(value: Column, key: str) -> Column:
    day = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")
    number = F.datediff(day, F.lit(_FIRST_DAY)).cast("long")
    new = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), _permuted_number(number, _DATE_HALVES, key).cast("int")), "yyyy-MM-dd")
    return F.when(number.between(0, _DATE_HALVES[0] * _DATE_HALVES[1] - 1), new).otherwise(value)


def _ipv4(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, "\\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    new = _let(_permuted_number(number, (65536, 65536), key), lambda n: F.concat_ws(
        ".", *[F.call_function("shiftright", n, F.lit(s)).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p < 256), new).otherwise(value)


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match; a value that fails its format's check is left alone."""
    name, kinds = F.substring_index(value, "@", 1), dict(KINDS)
    ssn = value.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$")
    return (F.when(value.contains("@"), F.concat(permuted(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
            .when(value.rlike(f"^{kinds['phone']}"), _phone(value, key))
            .when(value.rlike(kinds["ipv4"]), _ipv4(value, key)).when(value.rlike(kinds["date"]), _date(value, key))
            .when(value.rlike(kinds["ssn"]), F.when(ssn, permuted(value, key)).otherwise(value))
            .when(value.rlike(kinds["card"]), _card(value, key)).otherwise(_phone(value, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms under ``key``.

    The rows of ``docs`` come back with the new ``text`` and ``n_replaced``;
    a column of that name is replaced.  Card numbers count only with a valid
    check digit, and get one; dates only if they exist, from 1800 to 2199;
    addresses only up to 255 in each part; social security numbers only in
    ranges that are given out.  Phone numbers are international ones of 8 to 15
    digits after ``+`` or ``00``, and national ones written in groups: ten digits as
    3-3-4, or 9 to 12 from a leading 0.  Without ``+``, digits in one run are no phone
    number.  Country codes and the domain of an e-mail address stay.
    Null and empty texts stay as they are.
    """
    pattern = "|".join(p for _, p in KINDS)
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(found, F.array().cast("array<string>")).alias("found"))
    rows = rows.select("doc", "found", F.transform("found", lambda v: _pseudonym(v, key)).alias("new"))
    pieces = F.zip_with(F.split("doc.text", pattern, -1), "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    text = F.when(F.size("found") == 0, F.col("doc.text")).otherwise(F.array_join(pieces, ""))
    count = F.size(F.filter(F.arrays_zip("found", "new"), lambda x: x["found"] != x["new"]))
    return rows.select(*[text.alias("text") if c.lower() == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != "n_replaced"],
                       count.alias("n_replaced"))
