"""Fingerprints of documents as homomorphic multiset hashes.

Every paragraph hashes to a wide vector; a document's fingerprint is the sum of
its paragraphs' vectors, lane by lane, modulo a power of two. So the order of
paragraphs does not matter, equal multisets have equal fingerprints, and a
paragraph is inserted or deleted by adding or subtracting its vector.

The first lanes add up hashes and tell multisets apart. The others count the
weight of the paragraphs whose hash has a certain bit: read as sums of random
signs, their cosine estimates how much of two texts is the same.

A fingerprint is an array of 67 longs: four sums of 32-bit hash parts, the total
weight, and 62 longs that each hold two bit lanes of 31 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMS = 4
_LANE = 31
_LOW = (1 << _LANE) - 1
_PAIR = 1 | 1 << _LANE


def paragraphs(text: Column) -> Column:
    """The hashed units: lines, also cut after the end of a sentence. None for null and empty text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?]) "), lambda p: p != "")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text. A paragraph weighs the square root of its length."""
    units = F.transform(paragraphs(text), lambda p: F.struct(
        F.xxhash64(p).alias("a"), F.xxhash64(p, F.lit(1)).alias("b"), F.ceil(F.sqrt(F.length(p))).cast("long").alias("w")))
    return _bound(units, _lanes)


def _bound(value: Column, use) -> Column:
    """use(value), with `value` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lanes(units: Column) -> Column:
    zero = F.lit(0).cast("long")

    def total(value) -> Column:
        return F.aggregate(units, zero, lambda acc, u: acc + value(u))

    def bits(name: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(_LANE - 1)), lambda k: F.aggregate(
            units, zero, lambda acc, u: acc + F.call_function("shiftright", u[name], k).bitwiseAND(F.lit(_PAIR)) * u["w"]))

    half = F.lit((1 << 32) - 1)
    parts = [total(lambda u: u["a"].bitwiseAND(half)), total(lambda u: F.shiftrightunsigned(u["a"], 32)),
             total(lambda u: u["b"].bitwiseAND(half)), total(lambda u: F.shiftrightunsigned(u["b"], 32))]
    return F.concat(F.array(*[p % (1 << 32) for p in parts], total(lambda u: u["w"])), bits("a"), bits("b"))


def _combined(a: Column, b: Column, sign: int) -> Column:
    both = F.zip_with(a, b, lambda x, y: x + sign * y)
    sums = F.transform(F.slice(both, 1, _SUMS), lambda x: F.pmod(x, F.lit(1 << 32)))
    return F.concat(sums, F.slice(both, _SUMS + 1, 1 + 2 * _LANE))


def inserted(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs behind `a` and `b`."""
    return _combined(a, b, 1)


def deleted(a: Column, b: Column) -> Column:
    """The fingerprint `a` without the paragraphs behind `b`, which `a` must hold."""
    return _combined(a, b, -1)


def fingerprint_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal numbers, lane by lane."""
    return F.array_join(F.transform(lanes, lambda x: F.lower(F.hex(x))), ".")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of text in common, 0 to 1; exactly 1 for equal fingerprints. The standard error is 0.09."""

    def signs(lanes: Column) -> Column:
        packed, weight = F.slice(lanes, _SUMS + 2, 2 * _LANE), F.get(lanes, F.lit(_SUMS))
        return F.transform(F.concat(F.transform(packed, lambda x: x.bitwiseAND(F.lit(_LOW))), F.transform(packed, lambda x: F.shiftright(x, _LANE))),
                           lambda x: (2 * x - weight).cast("double"))

    start = F.struct(*[F.lit(0.0).alias(n) for n in ("ab", "aa", "bb")])
    cosine = F.aggregate(F.arrays_zip(signs(a).alias("x"), signs(b).alias("y")), start,
                         lambda s, v: F.struct((s["ab"] + v["x"] * v["y"]).alias("ab"), (s["aa"] + v["x"] * v["x"]).alias("aa"), (s["bb"] + v["y"] * v["y"]).alias("bb")),
                         lambda s: F.when((s["aa"] > 0) & (s["bb"] > 0), s["ab"] / F.sqrt(s["aa"] * s["bb"])).otherwise(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """`docs` with the fingerprint of text (null: as empty) in a column `fingerprint`, which replaces one of that name."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))
