"""Trace returned units back to the purchases they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.enrich import invoice_time
from retailflow.operators.joins import join_null_safe
from retailflow.plans.records import lines

_ITEM = ["CustomerID", "StockCode"]


def lines_with_returns(sales: DataFrame) -> DataFrame:
    """All lines of the customers' codes that were ever returned; the others, which are most, explain nothing."""
    known = sales.filter(F.col("CustomerID").isNotNull())
    return join_null_safe(known, known.filter("Quantity < 0").select(*_ITEM).distinct(), _ITEM, "left_semi")


def trace_returns(sales: DataFrame) -> DataFrame:
    """Units of each return by the purchase they come from; null where no purchase explains them.

    A return takes units from earlier purchases of the same customer and code,
    the first purchase first. Laid end to end, the units of purchases and the
    units that returns take are two divisions of one line, so the matches are
    the pieces between neighbouring ends. Windows find them without pairing rows.
    """
    invoices = (lines_with_returns(sales).groupBy(*_ITEM, "InvoiceNo")
                .agg(F.sum("Quantity").cast("bigint").alias("units"), F.min(invoice_time()).alias("time")).filter("units != 0"))
    bought, returned = F.greatest("units", F.lit(0)), F.greatest(-F.col("units"), F.lit(0))
    order = Window.partitionBy(*_ITEM).orderBy("time", F.col("units") < 0, "InvoiceNo")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    ends = (invoices.withColumns({"bought": F.sum(bought).over(upto), "returned": F.sum(returned).over(upto)})
            # What earlier returns found no purchase for is never taken from later ones.
            .withColumn("taken", F.col("returned") + F.least(F.lit(0), F.min(F.col("bought") - F.col("returned")).over(upto)))
            .withColumn("taken_here", F.col("taken") - F.coalesce(F.lag("taken").over(order), F.lit(0))))
    invoice = F.struct("InvoiceNo", "time")
    is_return = F.col("units") < 0
    ends = ends.select(*_ITEM, "units", "taken_here", invoice.alias("invoice"), F.when(is_return, F.col("taken")).otherwise(F.col("bought")).alias("end"))
    back = Window.partitionBy(*_ITEM).orderBy(F.desc("end"))
    reaching = back.rangeBetween(Window.unboundedPreceding, 0)
    pieces = (ends.filter("units > 0 OR taken_here > 0")
              .select(*_ITEM, F.last(F.when(is_return, F.col("invoice")), ignorenulls=True).over(reaching).alias("r"),
                      F.last(F.when(~is_return, F.col("invoice")), ignorenulls=True).over(reaching).alias("p"),
                      (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("units"))
              .filter("r IS NOT NULL AND units > 0"))
    unexplained = (ends.filter("units < 0").select(*_ITEM, F.col("invoice").alias("r"), F.lit(None).cast("struct<InvoiceNo:string,time:timestamp>").alias("p"),
                                                   (-F.col("units") - F.col("taken_here")).alias("units")).filter("units > 0"))
    return pieces.unionByName(unexplained).select(
        *_ITEM, F.col("r.InvoiceNo").alias("return_invoice"), F.col("p.InvoiceNo").alias("purchase_invoice"),
        F.col("r.time").alias("return_time"), F.col("p.time").alias("purchase_time"), "units")


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units of every identified customer, by return and purchase."""
    return trace_returns(lines(spark, data_dir))
