"""Market-basket reports: frequent code sets, association rules, top co-bought pairs.

A basket is the set of distinct stock codes of one sale invoice (numbers not
starting with C or A). Baskets are bounded by the stock-code vocabulary, so
`collect_set` per invoice is safe even for a huge invoice. Frequent sets grow by
one code a pass: tasks count the candidate sets in bitmaps of their baskets, so
neither a basket's pairs nor its sets are listed or shuffled. Rules and pair
rankings are joins over the frequent sets only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.enrich import is_sale
from retailflow.session import read_table, saved

LINES = "invoice_lines"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.2
TOP_PAIRS = 100
#: Candidate sets whose bitmaps a task holds at once.
SETS_AT_ONCE = 1024


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale invoice: items, the set of its distinct stock codes."""
    return (read_table(spark, data_dir, LINES).filter(is_sale())
            .groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("items")))


def _numbered(codes: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Baskets of two or more of `codes`, as the codes' positions in that list."""
    def number(batches):
        for batch in batches:
            items = batch.column(0)
            places = pc.index_in(items.flatten(), value_set=pa.array(codes, items.type.value_type))
            baskets = pc.list_parent_indices(items).to_numpy()
            known = places.is_valid().to_numpy(zero_copy_only=False)
            places, baskets = places.drop_null().to_numpy(), baskets[known]
            sizes = np.bincount(baskets, minlength=len(items))
            places, sizes = places[sizes[baskets] > 1], sizes[sizes > 1]
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype("int32")
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, places.astype("int32"))], ["held"])
    return number


def _counted(candidates: np.ndarray, codes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Baskets that hold each of the `candidates` (a row of code numbers each), by the candidate's number."""
    def count(batches):
        found = np.zeros(len(candidates), "int64")
        for batch in batches:
            held = batch.column(0)
            holds = np.zeros((codes, len(held)), bool)
            holds[held.flatten().to_numpy(), pc.list_parent_indices(held).to_numpy()] = True
            bits = np.packbits(holds, axis=1)
            for start in range(0, len(candidates), SETS_AT_ONCE):
                some = candidates[start:start + SETS_AT_ONCE]
                all_held = bits[some[:, 0]]
                for column in some.T[1:]:
                    all_held &= bits[column]
                found[start:start + SETS_AT_ONCE] += np.bitwise_count(all_held).sum(axis=1, dtype="int64")
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["candidate", "baskets"])
    return count


def _candidates(sets: list[tuple[int, ...]]) -> np.ndarray:
    """Sets with one code more than `sets`, all of whose subsets of that smaller size are among them."""
    known, grown = set(sets), []
    for first, same in groupby(sorted(sets), key=lambda s: s[:-1]):
        last = [s[-1] for s in same]
        for i, a in enumerate(last):
            grown += [(*first, a, b) for b in last[i + 1:]
                      if all((*first[:k], *first[k + 1:], a, b) in known for k in range(len(first)))]
    return np.array(grown, "int32")


def mine(basket_df: DataFrame, min_support: float) -> DataFrame:
    """Frequent sets (items sorted in binary order, baskets = support count).

    A set is on no more baskets than any part of it, so only sets whose parts are all frequent are counted. The driver
    holds the frequent sets of one size and the candidates of the next, never baskets.
    """
    spark = basket_df.sparkSession
    least = max(1, math.ceil(min_support * basket_df.count()))
    singles = (basket_df.select(F.explode(F.array_distinct("items")).alias("code")).groupBy("code")
               .agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= least).collect())
    singles = sorted((r.code, r.baskets) for r in singles)
    codes = [code for code, _ in singles]
    found = [([code], n) for code, n in singles]
    held = saved(basket_df.select("items").mapInArrow(_numbered(codes), "held array<int>"), "basket-codes")
    candidates = _candidates([(i,) for i in range(len(codes))])
    while len(candidates):
        counts = (held.filter(F.size("held") >= candidates.shape[1]).mapInArrow(_counted(candidates, len(codes)), "candidate long, baskets long")
                  .groupBy("candidate").agg(F.sum("baskets").alias("baskets")).filter(F.col("baskets") >= least).collect())
        sets = [(tuple(candidates[r.candidate].tolist()), r.baskets) for r in counts]
        found += [([codes[i] for i in s], n) for s, n in sets]
        candidates = _candidates([s for s, _ in sets])
    return spark.createDataFrame(found, "items array<string>, baskets bigint")


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
                      ) -> DataFrame:
    """Code sets on at least `min_support` of baskets (count at least ceil(min_support * B))."""
    b = saved(baskets(spark, data_dir).select("items"), "baskets")
    total = b.count()
    sets = mine(b, min_support)
    return sets.select("items", "baskets", (F.col("baskets") / F.lit(total)).alias("support"))


def rules_from_itemsets(sets: DataFrame, total: int, min_confidence: float = MIN_CONFIDENCE
                        ) -> DataFrame:
    """For each frequent set S (size >= 2) and c in S: S - c => c, with confidence and lift."""
    big = sets.filter(F.size("items") >= 2)
    candidates = big.select(F.col("items").alias("_set"), F.col("baskets"),
                            F.explode("items").alias("consequent"))
    candidates = candidates.withColumn("antecedent",
                                       F.array_except("_set", F.array(F.col("consequent"))))
    sup = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("_ante"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                     F.col("baskets").alias("_cons"))
    rules = candidates.join(sup, "antecedent").join(single, "consequent")
    confidence = F.col("baskets") / F.col("_ante")
    return (rules.withColumn("confidence", confidence)
            .withColumn("lift", F.col("confidence") / (F.col("_cons") / F.lit(total)))
            .filter(F.col("confidence") >= min_confidence)
            .select(F.array_sort("antecedent").alias("antecedent"), "consequent", "confidence",
                    "lift", "baskets"))


def association_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules 'baskets with these codes also hold that code' from the frequent sets."""
    b = saved(baskets(spark, data_dir).select("items"), "baskets")
    total = b.count()
    return rules_from_itemsets(mine(b, min_support), total, min_confidence)


def _pairs(items: DataFrame, codes: DataFrame) -> DataFrame:
    """Baskets per pair of `codes`."""
    kept = items.join(codes.select("StockCode"), "StockCode")
    other = kept.select("InvoiceNo", F.col("StockCode").alias("code_b"))
    return (kept.withColumnRenamed("StockCode", "code_a").join(other, "InvoiceNo").filter("code_a < code_b")
            .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("invoices")))


def product_pair_counts(spark: SparkSession, data_dir: str, top: int = TOP_PAIRS) -> DataFrame:
    """The `top` code pairs most often in one basket, ranked by count, then codes.

    No pair is in more baskets than either of its codes. So pairs among the
    most frequent codes first give a count t that `top` pairs reach, and then
    only codes in at least t baskets can be part of the result.
    """
    items = read_table(spark, data_dir, LINES).filter(is_sale()).select("InvoiceNo", "StockCode").distinct()
    codes = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets"))
    order = [F.desc("invoices"), "code_a", "code_b"]
    frequent = codes.orderBy(F.desc("baskets"), "StockCode").limit(top)
    reached = [r.invoices for r in _pairs(items, frequent).orderBy(*order).limit(top).collect()]
    least = reached[-1] if len(reached) == top else 1
    best = _pairs(items, codes.filter(F.col("baskets") >= least)).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "code_a", "code_b", "invoices")


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
           WHERE NOT (InvoiceNo LIKE 'C%' OR InvoiceNo LIKE 'A%')),
p AS (SELECT x.StockCode AS code_a, y.StockCode AS code_b, count(*) AS invoices
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY invoices DESC, code_a, code_b) AS INTEGER) AS rank,
       code_a, code_b, invoices
FROM p QUALIFY rank <= 100
"""
