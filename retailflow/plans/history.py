"""One transaction history over the typed lines, the message topic and the CSV exports.

Lines that cannot be read are set aside with a reason instead of failing the
job, and the job checks that history and quarantine together hold every line.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions import records
from retailflow.functions.avro import check_record
from retailflow.functions.enrich import invoice_time, line_total
from retailflow.plans.records import EXPORTS, LINES, csv_scan, lines
from retailflow.plans.topic import dedup_resent_messages
from retailflow.schema import ENRICHED_SCHEMA, RECORD_FIELDS
from retailflow.session import path_exists, read_table, work_dir
from retailflow.sources import lake

log = logging.getLogger(__name__)

HISTORY_SCHEMA = T.StructType([T.StructField("source", T.StringType(), True), *ENRICHED_SCHEMA.fields])


def _judged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    none = F.lit(None).cast("string")
    return lines(spark, data_dir).select(F.lit("lines").alias("source"), none.alias("origin"), none.alias("reason"), *RECORD_FIELDS)


def _judged_messages(messages: DataFrame) -> DataFrame:
    checked = messages.select("partition", "offset", check_record(F.col("value")).alias("c"))
    return checked.select(F.lit("topic").alias("source"), F.concat_ws(":", "partition", "offset").alias("origin"),
                          F.when(~F.col("c.ok"), F.coalesce("c.reason", F.lit("bad_payload"))).alias("reason"),
                          *[f"c.{n}" for n in RECORD_FIELDS])


def _judged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    text = csv_scan(spark, data_dir).withColumn("reason", records.unreadable_number())
    typed = records.normalized_columns()
    return text.select(F.lit("exports").alias("source"), F.concat_ws(":", "file_name", "line_no").alias("origin"), "reason",
                       *[F.when(F.col("reason").isNull(), typed[n]).alias(n) for n in RECORD_FIELDS])


def _write_judged(judged: DataFrame) -> tuple[str, str]:
    """Divide the lines into history and quarantine in one write, as reading them all is costly; returns both paths.

    A folder name can't tell an empty Country from none, so lines set aside keep theirs in a column.
    """
    spark, both, quarantine = judged.sparkSession, work_dir(judged.sparkSession, "history"), work_dir(judged.sparkSession, "history-quarantine")
    bad = F.col("reason").isNotNull()
    lake.write_partitioned(judged.withColumns({"bad": bad, "origin": F.when(bad, F.col("origin")), "bad_country": F.when(bad, F.col("Country")),
                                               "Country": F.when(~bad, F.col("Country"))}), both, ("bad", "Country"))
    history, aside = f"{both}/bad=false", f"{both}/bad=true"
    if not path_exists(spark, history):
        spark.createDataFrame([], judged.schema).write.parquet(history)
    if path_exists(spark, aside):
        fields = T.StructType([*judged.schema.fields, T.StructField("bad_country", T.StringType())])
        found = spark.read.schema(fields).parquet(aside).withColumn("Country", F.col("bad_country")).select(*judged.columns)
    else:
        found = spark.createDataFrame([], judged.schema)
    found.write.parquet(quarantine)
    return history, quarantine


def consolidate(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write the history, partitioned by Country, and the quarantine table; returns both paths.

    The quarantine names each line's source, reason and origin (partition and
    offset, or file and line number). Raises if a line of a source is in neither.
    """
    taken_messages = Observation("messages")
    messages = dedup_resent_messages(spark, data_dir).observe(taken_messages, F.count(F.lit(1)).alias("n"))
    judged = (_judged_lines(spark, data_dir).unionByName(_judged_messages(messages)).unionByName(_judged_exports(spark, data_dir))
              .withColumns({"InvoiceDateParsed": invoice_time(strict=False), "TotalAmount": line_total()}))
    judged = judged.withColumn("reason", F.coalesce("reason", F.when(F.col("InvoiceDateParsed").isNull(), F.lit("bad_date"))))
    history, quarantine = _write_judged(judged)

    taken = {"lines": read_table(spark, data_dir, LINES).count(), "topic": int(taken_messages.get["n"]),
             "exports": read_table(spark, data_dir, EXPORTS).filter("line_no > 0").count()}
    kept = lake.read_landed(spark, history, HISTORY_SCHEMA).select("source")
    aside = spark.read.schema(judged.schema).parquet(quarantine).select("source")
    found = dict.fromkeys(taken, 0) | {r["source"]: r["count"] for r in kept.unionAll(aside).groupBy("source").count().collect()}
    if found != taken:
        raise AssertionError(f"history and quarantine hold {found} lines, but the sources have {taken}")
    log.info("history in %s, lines set aside in %s", history, quarantine)
    return history, quarantine


def consolidated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable transaction line of the three sources, without producer resends."""
    history, _ = consolidate(spark, data_dir)
    return lake.read_landed(spark, history, HISTORY_SCHEMA)


def products(history: DataFrame) -> DataFrame:
    """Per stock code: its most frequent name, its other names, and when and how often it was sold.

    Sales lines have a price and a quantity above 0. Lines are counted per code
    and name first, so a code with most of the lines is no larger than the rest.
    """
    sold = (F.col("UnitPrice") > 0) & ~F.isnan("UnitPrice") & (F.col("Quantity") > 0)
    name = F.trim("Description")
    per_name = (history.filter(F.col("StockCode") != records.MISSING_TEXT)
                .groupBy("StockCode", F.when(sold & (name != ""), name).alias("name"))
                .agg(F.count(F.when(sold, 1)).alias("n"), F.min(F.when(sold, F.col("InvoiceDateParsed"))).alias("first"),
                     F.max(F.when(sold, F.col("InvoiceDateParsed"))).alias("last")))
    named = F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("rank"), "name"))
    per_code = per_name.groupBy("StockCode").agg(
        F.min(named)["name"].alias("name"), F.collect_set("name").alias("names"), F.min("first").alias("first_sold"),
        F.max("last").alias("last_sold"), F.sum("n").alias("sales_lines"))
    others = F.sort_array(F.filter("names", lambda x: x != F.col("name")))
    return per_code.select("StockCode", "name", others.alias("other_names"), "first_sold", "last_sold", "sales_lines")


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stock code of the consolidated history."""
    return products(consolidated_history(spark, data_dir))
