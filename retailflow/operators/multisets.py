"""Compare two large tables as multisets, looking closely only where they differ.

Every row belongs to a leaf by its hash. A leaf is summed up by its number of
rows and the sums of a second hash, which do not depend on the order of rows,
files or partitions. Leaves that agree in these sums hold the same rows as often
(up to chance in a 64-bit sum). The others are divided into leaves of a few rows,
which are compared in the same way, and only rows of those that differ are shuffled
and counted. Two equal tables thus cost one scan each and a shuffle of small sums,
and scattered differences cost little more than the rows around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import join_null_safe
from retailflow.session import saved

#: Rows per leaf to aim for.
LEAF_ROWS = 1000
MAX_LEAF_BITS = 24
#: A leaf that differs is divided into 2**FINER_BITS.
FINER_BITS = 7


def _hash(columns: list[str], seed: int) -> Column:
    """A row's hash. Nulls are marked, as they would leave the hash unchanged; NaN equals NaN, and 0.0 equals -0.0."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def leaf_sums(df: DataFrame, columns: list[str], bits: int) -> DataFrame:
    """leaf, n, high and low: number of rows and sums of hash halves, for each of up to 2**bits leaves."""
    rows = df.select(_leaf(columns, bits).alias("leaf"), _hash(columns, 2).alias("h"))
    return rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.sum(F.shiftright("h", 32)).alias("high"),
                                    F.sum(F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))


def _leaf(columns: list[str], bits: int) -> Column:
    return F.pmod(_hash(columns, 1), F.lit(1 << bits))


def _differing_leaves(left: DataFrame, right: DataFrame, columns: list[str], bits: int) -> DataFrame:
    """_leaf: the leaves in which the two sides don't hold the same rows."""
    sums = [leaf_sums(side, columns, bits) for side in (left, right)]
    same = [F.coalesce(f"l.{c}", F.lit(0)) == F.coalesce(f"r.{c}", F.lit(0)) for c in ("n", "high", "low")]
    differing = (sums[0].alias("l").join(sums[1].alias("r"), F.col("l.leaf") == F.col("r.leaf"), "full")
                 .filter(~(same[0] & same[1] & same[2])).select(F.coalesce("l.leaf", "r.leaf").alias("_leaf")))
    return saved(differing, "differing-leaves")  # with its true size known to the planner


def _rows_of(side: DataFrame, columns: list[str], bits: int, leaves: DataFrame) -> DataFrame:
    return side.select(*columns, _leaf(columns, bits).alias("_leaf")).join(leaves, "_leaf", "left_semi").select(*columns)


def rows_near_differences(left: DataFrame, right: DataFrame, columns: list[str], leaf_bits: int) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides that share a small leaf with a difference; all others are the same on both."""
    leaves = _differing_leaves(left, right, columns, leaf_bits)
    within = [_rows_of(side, columns, leaf_bits, leaves) for side in (left, right)]
    finer = leaf_bits + FINER_BITS
    leaves = _differing_leaves(*within, columns, finer)
    return _rows_of(left, columns, finer, leaves), _rows_of(right, columns, finer, leaves)


def multiset_differences(left: DataFrame, right: DataFrame, columns: list[str], left_count: str = "left_count",
                         right_count: str = "right_count", leaf_bits: int | None = None) -> DataFrame:
    """One row per distinct row that `left` and `right` hold a different number of times, with both numbers.

    Rows are compared in `columns`: null equals null and NaN equals NaN. Both
    sides are read up to four times, so save them first if they are costly.
    `leaf_bits` defaults to leaves of about a thousand rows.
    """
    if leaf_bits is None:
        leaf_bits = min(MAX_LEAF_BITS, max(1, (left.count() // LEAF_ROWS).bit_length()))
    left, right = rows_near_differences(left, right, columns, leaf_bits)

    def counted(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))

    both = join_null_safe(counted(left, left_count), counted(right, right_count), columns, "full")
    both = both.withColumns({c: F.coalesce(c, F.lit(0).cast("bigint")) for c in (left_count, right_count)})
    return both.filter(F.col(left_count) != F.col(right_count)).select(*columns, left_count, right_count)
