"""How many customers groups share, from one small saved summary per group.

A summary is a theta sketch of the group's customers: a sample of their hashes
whose size is bounded however many customers there are. Two sketches tell how
many customers both groups have, so any pair can be answered later without
reading an invoice line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.enrich import invoice_month
from retailflow.plans.records import lines
from retailflow.session import work_dir

#: Hashes per sketch, as a power of two: a standard error of 0.8% in at most 128 KB.
SKETCH_BITS = 14


def save_customer_sketches(sales: DataFrame, path: str) -> None:
    """Write kind, name and customers (a sketch) of every country and month of `sales`.

    Lines without a customer count for no one, but their groups are kept.
    """
    groups = F.array(F.struct(F.lit("country").alias("kind"), F.col("Country").alias("name")),
                     F.struct(F.lit("month").alias("kind"), F.date_format(invoice_month(), "yyyy-MM").alias("name")))
    members = sales.select("CustomerID", F.explode(groups).alias("g")).select("g.kind", "g.name", "CustomerID")
    members.groupBy("kind", "name").agg(F.theta_sketch_agg("CustomerID", SKETCH_BITS).alias("customers")).write.parquet(path)


def shared_customers(sketches: DataFrame) -> DataFrame:
    """Every pair of groups of one kind, with estimates of the customers of each and of both."""
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    pairs = sketches.alias("a").join(sketches.alias("b"), (F.col("a.kind") == F.col("b.kind")) & (F.col("a.name") < F.col("b.name")))
    return pairs.select("a.kind", F.col("a.name").alias("group_a"), F.col("b.name").alias("group_b"),
                        size(F.col("a.customers")).alias("customers_a"), size(F.col("b.customers")).alias("customers_b"),
                        size(F.theta_intersection("a.customers", "b.customers")).alias("shared"))


def customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that any two countries, or any two months, have in common."""
    path = work_dir(spark, "customer-sketches")
    save_customer_sketches(lines(spark, data_dir), path)
    return shared_customers(spark.read.parquet(path))
