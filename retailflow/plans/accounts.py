"""How trade accounts buy over time: their return, shifts in demand, and what follows what."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.enrich import invoice_day, is_sale
from retailflow.session import read_table, work_dir

ACCOUNTS = "account_lines"
#: Shortest stretch of weeks that counts as a level of its own.
LEVEL_WEEKS = 4
MIN_CUSTOMERS = 10
MIN_SHARE = 0.01
_SHIFTS = "array<struct<week:int,mean_before:double,mean_after:double>>"


def account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNTS)


def return_curve(purchases: DataFrame, last_day: date | None) -> DataFrame:
    """Kaplan-Meier estimate of a second purchase: days, at_risk, returned and chance.

    `purchases` has CustomerID and day, and is known up to `last_day`. A customer's wait runs from the first to the second day
    with a purchase; without one it breaks off on the last day, so customers
    who are still waiting count for as long as they were seen.
    """
    days = purchases.distinct().groupBy("CustomerID").agg(F.array_sort(F.collect_list("day")).alias("days"))  # one per calendar day at most
    second, end = F.get("days", F.lit(1)), F.lit(last_day).cast("date")
    waits = days.select(F.datediff(F.coalesce(second, end), F.get("days", F.lit(0))).alias("days"), second.isNotNull().cast("int").alias("returned"))
    # From here on there is one row per length of a wait, as many as the calendar has days.
    per_length = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.sum("returned").alias("returned"))
    longer = Window.partitionBy(F.lit(0)).orderBy(F.desc("days"))
    curve = per_length.withColumn("at_risk", F.sum("n").over(longer)).filter("returned > 0")
    shorter = Window.partitionBy(F.lit(0)).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)
    return curve.select("days", "at_risk", "returned", (1 - stayed).alias("chance"))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a new trade account buys again within a number of days."""
    rows = account_lines(spark, data_dir).select("CustomerID", "InvoiceNo", invoice_day().alias("day"))
    return return_curve(rows.filter(F.col("CustomerID").isNotNull() & is_sale()).select("CustomerID", "day"), rows.agg(F.max("day")).first()[0])


def level_shifts(series: np.ndarray, shortest: int = LEVEL_WEEKS) -> list[int]:
    """Where new levels begin: the cuts of least cost, of equal ones the fewest, then the earliest.

    The cost is the sum of squared differences from each stretch's mean, plus
    3 ln(n) times the noise per cut; noise is half the mean squared step.
    """
    n = len(series)
    sums, squares = (np.concatenate(([0.0], np.cumsum(series ** k))) for k in (1, 2))
    if n < 2 * shortest:
        return []
    penalty = 3 * math.log(n) * float(np.mean(np.diff(series) ** 2)) / 2
    margin = 1e-9 * (squares[-1] + 1)  # rounding, not a difference
    cost, cuts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    for end in range(shortest, n + 1):
        begin = np.arange(0, end - shortest + 1)
        stretch = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = stretch + np.where(begin > 0, cost[begin] + penalty, 0.0)
        cost[end] = total.min()
        tied = [cuts[b] + [int(b)] if b else [] for b in np.flatnonzero(total <= cost[end] + margin)]
        cuts[end] = min(tied, key=lambda c: (len(c), c))
    return cuts[n]


def demand_shifts(units: DataFrame, weeks: int) -> DataFrame:
    """StockCode and shifts: weeks from which on a code sells at a new level, with the means before and after.

    `units` has StockCode, week (0 to `weeks` - 1) and units, one row per code
    and week with sales; other weeks are 0.
    """

    @F.pandas_udf(_SHIFTS)
    def shifts(sold: pd.Series) -> pd.Series:
        out = []
        for rows in sold:
            series = np.zeros(weeks)
            for r in rows:
                series[r["week"]] = r["units"]
            edges = [0, *level_shifts(series), weeks]
            means = [float(series[a:b].mean()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            out.append([{"week": w, "mean_before": a, "mean_after": b} for w, a, b in zip(edges[1:-1], means[:-1], means[1:], strict=True)])
        return pd.Series(out)

    series = units.groupBy("StockCode").agg(F.collect_list(F.struct("week", "units")).alias("sold"))  # one per week at most
    return series.select("StockCode", shifts("sold").alias("shifts"))


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a product's sales to trade accounts moved to a new level."""
    sales = account_lines(spark, data_dir).filter(is_sale()).select("StockCode", F.trunc(invoice_day(), "week").alias("monday"), "Quantity")
    span = sales.agg(F.min("monday").alias("first"), F.max("monday").alias("last")).first()
    weeks = (span["last"] - span["first"]).days // 7 + 1 if span["first"] else 0
    first = F.lit(span["first"]).cast("date")
    units = sales.groupBy("StockCode", (F.datediff("monday", first) / 7).cast("int").alias("week")).agg(F.sum("Quantity").alias("units"))
    found = demand_shifts(units, weeks).select("StockCode", F.explode("shifts").alias("s"))
    return found.select("StockCode", F.date_add(first, F.col("s.week") * 7).alias("week"), "s.mean_before", "s.mean_after")


def followed_sequences(purchases: DataFrame, min_customers: int = MIN_CUSTOMERS, min_share: float = MIN_SHARE) -> DataFrame:
    """items, customers and support of the sequences of codes that enough customers buy on rising days.

    `purchases` has CustomerID, day and StockCode. Only codes that enough
    customers buy at all can be part of one, so others are dropped first.
    """
    spark = purchases.sparkSession
    path = work_dir(spark, "purchase-days")
    purchases.select("CustomerID", "day", "StockCode").distinct().write.parquet(path)
    purchases = spark.read.parquet(path)
    everyone = purchases.select("CustomerID").distinct().count()
    least = max(min_customers, math.ceil(round(min_share * everyone, 6)), 1)
    common = purchases.groupBy("StockCode").agg(F.countDistinct("CustomerID").alias("n")).filter(F.col("n") >= least).select("StockCode")
    days = purchases.join(common, "StockCode").groupBy("CustomerID", "day").agg(F.array_sort(F.collect_list("StockCode")).alias("codes"))
    sequences = days.groupBy("CustomerID").agg(F.transform(F.array_sort(F.collect_list(F.struct("day", "codes"))), lambda d: d["codes"]).alias("sequence"))
    sequences.select("sequence").write.parquet(f"{path}-sequences")
    sequences = spark.read.parquet(f"{path}-sequences")
    n = sequences.count()
    if n < least:
        return spark.createDataFrame([], "items array<string>, customers bigint, support double")
    mined = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=1000).findFrequentSequentialPatterns(sequences)
    single = (F.size("sequence") > 1) & F.forall("sequence", lambda codes: F.size(codes) == 1)
    return mined.filter(single).select(F.flatten("sequence").alias("items"), F.col("freq").alias("customers"), (F.col("freq") / F.lit(everyone)).alias("support"))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trade accounts buy after what."""
    sales = account_lines(spark, data_dir).filter(F.col("CustomerID").isNotNull() & is_sale())
    return followed_sequences(sales.select("CustomerID", invoice_day().alias("day"), "StockCode"))
