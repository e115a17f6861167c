"""Link cancellations to the sales they undo while both keep arriving.

Lines may arrive in any order and however late, so no link is ever final: a
sale that arrives later may be a better match. The stream therefore keeps the
sales and cancellations themselves, once each however often their lines repeat,
as state in its checkpoint, and lands those that a batch has changed. Links are
cut from the current ones whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.enrich import invoice_time, is_cancellation, is_sale

#: A sale can be cancelled for this long.
CANCELLABLE = "INTERVAL 720 HOURS"
#: What identifies a sale or cancellation: one invoice may sell a product at several times, but cancels it once.
KEYS = ["CustomerID", "StockCode", "InvoiceNo", "sold_at"]


def cancellation_events(lines: DataFrame) -> DataFrame:
    """Sales and cancellations of products, from a stream or table of invoice lines; for update mode.

    `sold_at` is null for cancellations, whose latest time is `cancelled_at`.
    Sales without a customer can't be matched and are left out.
    """
    at, cancels = invoice_time(), is_cancellation()
    rows = lines.filter(cancels | (is_sale() & (F.col("Quantity") > 0) & F.col("CustomerID").isNotNull()))
    return (rows.select("CustomerID", "StockCode", "InvoiceNo", F.when(~cancels, at).alias("sold_at"), F.when(cancels, at).alias("at"))
            .groupBy(*KEYS).agg(F.max("at").alias("cancelled_at")))


def link_cancellations(events: DataFrame) -> DataFrame:
    """Every cancellation with the latest sale of the same customer and product up to 30 days before it, or nulls.

    Of sales at one time the first invoice counts. One sale may serve several cancellations.
    """
    sales = (events.filter(F.col("sold_at").isNotNull()).groupBy("CustomerID", "StockCode", F.col("sold_at").alias("at"))
             .agg(F.min("InvoiceNo").alias("sale_invoice")).withColumn("cancel_invoice", F.lit(None).cast("string")))
    cancellations = events.filter(F.col("sold_at").isNull()).select(
        "CustomerID", "StockCode", F.col("cancelled_at").alias("at"), F.lit(None).cast("string").alias("sale_invoice"), F.col("InvoiceNo").alias("cancel_invoice"))
    item = Window.partitionBy("CustomerID", "StockCode").orderBy("at", F.col("cancel_invoice").isNotNull())  # the invoices of one customer and product
    sale = F.when(F.col("sale_invoice").isNotNull(), F.struct("sale_invoice", F.col("at").alias("sold_at")))
    last = F.last(sale, ignorenulls=True).over(item.rowsBetween(Window.unboundedPreceding, 0))
    linked = sales.unionByName(cancellations).withColumn("sale", last).filter(F.col("cancel_invoice").isNotNull())
    linked = linked.withColumn("sale", F.when(F.col("at") <= F.col("sale.sold_at") + F.expr(CANCELLABLE), F.col("sale")))
    return linked.select("CustomerID", "cancel_invoice", "StockCode", F.col("at").alias("cancelled_at"), "sale.sale_invoice", "sale.sold_at")
