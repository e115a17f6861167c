"""Finish a publish of export lines that broke off."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.multisets import multiset_differences
from retailflow.plans.records import record_messages
from retailflow.session import path_exists, work_dir
from retailflow.sources import message_table
from retailflow.sources.csv_exports import scan_export_lines

log = logging.getLogger(__name__)


def publish_missing(export_lines: DataFrame, table: str) -> tuple[int, int]:
    """Send the messages of `export_lines` that a message table lacks; returns how many it held and how many were sent.

    A line that occurs several times is sent until the topic holds it as often.
    What is already there stays, so running this again sends nothing. Every
    line is encoded before the first is sent, so a bad one fails the job in time.
    """
    spark = export_lines.sparkSession
    messages = record_messages(scan_export_lines(export_lines))
    held = spark.createDataFrame([], messages.schema)
    if path_exists(spark, table):
        held = message_table.read_messages(spark, table).select("key", "value")
    short = multiset_differences(messages, held, ["key", "value"], "wanted", "held").filter("wanted > held")
    path = work_dir(spark, "missing-messages")
    short.select("key", "value", (F.col("wanted") - F.col("held")).alias("n")).write.parquet(path)
    missing = spark.read.parquet(path).select("key", "value", F.explode(F.sequence(F.lit(1), F.col("n"))))
    there, sent = held.count(), 0 if missing.isEmpty() else message_table.publish(missing.select("key", "value"), table)
    log.info("%s held %d messages, sent %d more", table, there, sent)
    return there, sent
