"""Find stock codes that are probably misspellings of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A code is only taken for a misspelling of one with this many times its lines.
TIMES = 10


def _shortened(code: Column) -> Column:
    """The code itself (at null) and what it becomes without one character, with the character and its place."""
    places = F.when(F.length(code) > 0, F.sequence(F.lit(1), F.length(code))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.struct(
        F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))).alias("text"), i.alias("at"), F.substring(code, i, F.lit(1)).alias("char")))
    return F.concat(F.array(F.struct(code.alias("text"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("char"))), without)


def probable_typos(lines: DataFrame, times: int = TIMES) -> DataFrame:
    """code and likely_code, with the lines of each: pairs of codes one slip apart that share a name.

    A slip inserts, removes or replaces a character, or swaps two neighbours.
    All of these leave the two codes equal once a character is taken from one
    or both, so codes are joined on what they become without one, and never
    compared with all others. Names are descriptions without outer blanks.
    """
    counts = lines.groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines"))
    name = F.trim("Description")
    named = lines.filter(name != "").select("StockCode", name.alias("name")).distinct().join(counts, "StockCode")
    keyed = named.select("name", "StockCode", "lines", F.explode(_shortened(F.col("StockCode"))).alias("s")).select("name", "StockCode", "lines", "s.*")
    a, b = (keyed.select("name", "text", *[F.col(c).alias(f"{c}_{side}") for c in ("StockCode", "lines", "at", "char")]) for side in "ab")
    apart = F.abs(F.col("at_a") - F.col("at_b"))
    slip = (F.col("at_a").isNull() != F.col("at_b").isNull()) | (apart == 0) | ((apart == 1) & (F.col("char_a") == F.col("char_b")))
    pairs = a.join(b, ["name", "text"]).filter((F.col("lines_b") >= F.col("lines_a") * times) & (F.col("StockCode_a") != F.col("StockCode_b")) & slip)
    return pairs.select(F.col("StockCode_a").alias("code"), F.col("StockCode_b").alias("likely_code"),
                        F.col("lines_a").alias("code_lines"), F.col("lines_b").alias("likely_lines")).distinct()
