"""Values that hold from one time until their key's next value: prices, rates, addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force_until_next(entries: DataFrame, keys: list[str], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """`entries` with `end`: when the key's next entry begins, null for its last. A key has one entry per start."""
    return entries.withColumn(end, F.lead(start).over(Window.partitionBy(*keys).orderBy(start)))


def join_in_force(events: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Every event with the value in force at its time `at`, or nulls if there was none.

    The join is on `keys`; an event is then compared with the entries of its key
    alone, so no rows multiply. A key with very many events is split by Spark's
    skew join, as only the side of the intervals must be complete in each part.
    """
    right = intervals.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in intervals.columns if c not in keys])
    holds = (events[at] >= right[start]) & (right[end].isNull() | (events[at] < right[end]))
    for k in keys:
        holds = (events[k] == right[f"_key_{k}"]) & holds
    return events.join(right, holds, "left").drop(*[f"_key_{k}" for k in keys])
