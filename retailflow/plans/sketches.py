"""Approximate and sampled views of the invoice lines, cheap at any scale.

* distinct customers per country and month: HyperLogLog++ (`approx_count_distinct`,
  relative standard deviation 1%), merged map-side per group;
* price quantiles per country: Greenwald-Khanna summaries (`percentile_approx`,
  rank error 1/accuracy);
* heavy-hitter stock codes: exact per-code counts with map-side combining (one
  pass; each task keeps one counter per code it has seen, and the stock-code
  vocabulary is fixed), compared with the total from a scalar subquery;
* a per-invoice Bernoulli sample decided by a seeded hash of InvoiceNo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.enrich import invoice_month
from retailflow.schema import RECORD_FIELDS
from retailflow.session import read_table

LINES = "invoice_lines"
# Relative standard deviation of the distinct-customer estimate.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES).select(*RECORD_FIELDS)


APPROX_DISTINCT_CUSTOMERS_SQL = """
SELECT Country, CAST(date_trunc('month', strptime(InvoiceDate, '%-m/%-d/%Y %-H:%M')) AS DATE) AS month,
       count(DISTINCT CustomerID) AS customers
FROM invoice_lines GROUP BY 1, 2
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified customers per Country and month."""
    return (lines(spark, data_dir).withColumn("month", invoice_month())
            .groupBy("Country", "month")
            .agg(F.approx_count_distinct("CustomerID", rsd=DISTINCT_RSD).alias("customers")))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of unit price per Country (NaN left out)."""
    q = F.percentile_approx("UnitPrice", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lines(spark, data_dir).filter(~F.isnan("UnitPrice"))
            .groupBy("Country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("Country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


HEAVY_HITTER_PRODUCTS_SQL = """
SELECT StockCode, count(*) AS lines FROM invoice_lines GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_lines)
"""


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
                          ) -> DataFrame:
    """Stock codes on at least `share` of all lines, with their line counts."""
    base = lines(spark, data_dir).select("StockCode")
    counts = base.groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy(F.lit(0)))  # one row per stock code
    return counts.withColumn("_total", total).filter(F.col("lines") >= F.lit(share) * F.col("_total")).drop("_total")


def _uniform(seed: int, key: str = "InvoiceNo"):
    """A number in [0, 1) fixed by the seed and the key alone."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def invoice_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                   seed: int = SAMPLE_SEED) -> DataFrame:
    """All lines of a seeded per-invoice sample; every Country keeps at least one invoice."""
    base = lines(spark, data_dir).withColumn("_u", _uniform(seed))
    per_country = (base.groupBy("Country")
                   .agg(F.min(F.when(F.col("_u") < fraction, F.col("_u"))).alias("_kept"),
                        F.min_by("InvoiceNo", F.struct("_u", "InvoiceNo")).alias("_fallback")))
    fallback = per_country.filter(F.col("_kept").isNull()).select(
        F.col("_fallback").alias("InvoiceNo"), F.lit(True).alias("_extra")).distinct()
    joined = base.join(fallback, "InvoiceNo", "left")  # an invoice stays whole, in all its countries
    return joined.filter((F.col("_u") < fraction) | F.col("_extra").isNotNull()).select(*RECORD_FIELDS)
