"""List prices derived from sales, and what accounts paid compared with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.enrich import invoice_month, invoice_time
from retailflow.operators.intervals import in_force_until_next, join_in_force
from retailflow.plans.records import lines
from retailflow.session import read_table

ACCOUNTS = "account_lines"

PRICE_AT_SALE_SQL = """
WITH priced AS (
  SELECT StockCode, date_trunc('month', strptime(InvoiceDate, '%-m/%-d/%Y %-H:%M')) AS valid_from, UnitPrice, count(*) AS n
  FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice) GROUP BY ALL),
prices AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY StockCode ORDER BY valid_from) AS valid_to
  FROM (SELECT StockCode, valid_from, UnitPrice AS list_price FROM priced
        QUALIFY row_number() OVER (PARTITION BY StockCode, valid_from ORDER BY n DESC, UnitPrice) = 1)),
sales AS (
  SELECT InvoiceNo, StockCode, strptime(InvoiceDate, '%-m/%-d/%Y %-H:%M') AS sold_at, UnitPrice
  FROM account_lines WHERE Quantity > 0)
SELECT s.InvoiceNo, s.StockCode, timezone('UTC', s.sold_at) AS sold_at, s.UnitPrice, p.list_price,
       timezone('UTC', p.valid_from) AS valid_from, timezone('UTC', p.valid_to) AS valid_to
FROM sales s LEFT JOIN prices p ON s.StockCode = p.StockCode AND s.sold_at >= p.valid_from
  AND (p.valid_to IS NULL OR s.sold_at < p.valid_to)
"""


def monthly_list_prices(sales: DataFrame) -> DataFrame:
    """StockCode, valid_from, valid_to and list_price, derived from invoice lines where no price list is kept.

    A code's price in a month is the one that most of its lines have, the lowest
    of equally frequent ones. It stays in force until the next month with sales.
    Prices of 0, below 0 or NaN are no sales.
    """
    sold = sales.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & ~F.isnan("UnitPrice"))
    month = invoice_month()
    # By price first, so a code with most of the lines is no larger than its number of prices.
    per_price = sold.groupBy("StockCode", month.alias("month"), "UnitPrice").agg(F.count(F.lit(1)).alias("n"))
    usual = per_price.groupBy("StockCode", "month").agg(F.min(F.struct(-F.col("n"), "UnitPrice"))["UnitPrice"].alias("list_price"))
    start = F.make_timestamp(F.year("month"), F.month("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return in_force_until_next(usual.select("StockCode", start.alias("valid_from"), "list_price"), ["StockCode"])


def price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale to a trade account with the list price in force at its time, null before the code's first price."""
    sales = (read_table(spark, data_dir, ACCOUNTS).filter("Quantity > 0")
             .select("InvoiceNo", "StockCode", invoice_time().alias("sold_at"), "UnitPrice"))
    priced = join_in_force(sales, monthly_list_prices(lines(spark, data_dir)), ["StockCode"], "sold_at")
    return priced.select("InvoiceNo", "StockCode", "sold_at", "UnitPrice", "list_price", "valid_from", "valid_to")
