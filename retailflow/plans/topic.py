"""Reports over the message topic itself: offsets, lag, resends, publish rate, lateness.

These read the envelope columns (and decode payloads only where invoice time
is needed). Per-partition ordered questions (what had a partition delivered
before this offset?) use the balanced ordered scans, because a topic has few
partitions and one of them may carry most of the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.avro import decode_record
from retailflow.functions.enrich import invoice_time
from retailflow.operators import ordered
from retailflow.session import read_table

TOPIC = "invoice_messages"
POSITIONS = "stream_positions"
RUNS = "message_runs"
# A message is late when its partition had already delivered invoice times this much later.
LATE_AFTER_HOURS = 24
# Offsets whose messages are counted together when positions are compared with the topic.
OFFSET_BLOCK = 4096


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC)


PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS end_offset, count(*) AS messages, min("timestamp") AS first_time,
       max("timestamp") AS last_time,
       count(DISTINCT key) + max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS distinct_invoices
FROM invoice_messages GROUP BY 1, 2
"""


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, message count, publish-time range and distinct keys per partition."""
    return (messages(spark, data_dir).groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("messages"),
                 F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
                 (F.countDistinct("key") + F.max(F.col("key").isNull().cast("int")))
                 .cast("bigint").alias("distinct_invoices")))


CONSUMER_LAG_SQL = """
SELECT p.savepoint_id, p."partition", p.consumer, p.saved_at, p."offset" AS saved_offset,
       coalesce((SELECT max(m."offset") + 1 FROM invoice_messages m
                 WHERE m.topic = p.topic AND m."partition" = p."partition"), 0) AS end_offset,
       (SELECT count(*) FROM invoice_messages m WHERE m.topic = p.topic
          AND m."partition" = p."partition" AND m."offset" >= p."offset") AS lag
FROM stream_positions p
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every saved position, how many messages its partition holds at or beyond it.

    Messages are counted per block of offsets. A position adds up the blocks
    after its own, and only within its own block are messages compared with it.
    """
    partition = ["topic", "partition"]
    block = F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")
    msgs = messages(spark, data_dir).select(*partition, "offset", block)
    positions = read_table(spark, data_dir, POSITIONS).withColumn("block", block)
    saved = positions.select(*partition, "block", F.col("offset").alias("saved_offset")).distinct()
    blocks = (msgs.select(*partition, "block", F.lit(1).alias("n"), (F.col("offset") + 1).alias("end"))
              .unionByName(saved.select(*partition, "block", F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("end")))
              .groupBy(*partition, "block").agg(F.sum("n").alias("n"), F.max("end").alias("end")))
    later = Window.partitionBy(*partition).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*partition, "block", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later"),
                           F.max("end").over(Window.partitionBy(*partition)).alias("end_offset"))
    near = (msgs.join(saved, [*partition, "block"]).filter(F.col("offset") >= F.col("saved_offset"))
            .groupBy(*partition, "saved_offset").agg(F.count(F.lit(1)).alias("near")))
    return (positions.withColumnRenamed("offset", "saved_offset").join(blocks, [*partition, "block"])
            .join(near, [*partition, "saved_offset"], "left")
            .select("savepoint_id", "partition", "consumer", "saved_at", "saved_offset", "end_offset",
                    (F.col("later") + F.coalesce("near", F.lit(0))).alias("lag")))


RESEND_REPORT_SQL = """
SELECT "partition", key, value, decode(key) AS invoice, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM invoice_messages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that appear more than once in a partition, with their copies' range."""
    return (messages(spark, data_dir).groupBy("partition", "key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"), F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"))
            .filter(F.col("copies") > 1)
            .select("partition", "key", "value", F.decode("key", "UTF-8").alias("invoice"),
                    "copies", "first_offset", "last_offset", "first_time", "last_time"))


PUBLISH_RATE_PER_MINUTE_SQL = """
SELECT "partition", date_trunc('minute', "timestamp") AS minute, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM invoice_messages GROUP BY 1, 2
"""


def publish_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per partition and minute of publish time."""
    return (messages(spark, data_dir)
            .groupBy("partition", F.date_trunc("minute", "timestamp").alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes")))


def late_arrivals(spark: SparkSession, data_dir: str, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Messages whose invoice time lies more than `hours` behind what the partition had delivered."""
    decoded = messages(spark, data_dir).select(
        "partition", "offset", decode_record(F.col("value")).alias("r"))
    events = decoded.select("partition", "offset", F.col("r.InvoiceNo").alias("InvoiceNo"),
                            invoice_time(F.col("r.InvoiceDate")).alias("event_time"))
    scanned = ordered.prior_max(events, ["partition"], ["offset"], "event_time", out="prior_max")
    delay = (F.unix_micros("prior_max") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    return (scanned.filter(F.col("prior_max") > F.col("event_time") + F.expr(f"INTERVAL {hours} HOURS"))
            .select("partition", "offset", "InvoiceNo", "event_time", "prior_max",
                    delay.alias("delay_hours")))


def dedup_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic without producer-rerun copies; genuinely repeated lines are kept.

    A producer run sends a line as often as its invoice repeats it. So the n-th
    copies of a payload in different runs are one line, of which the message
    with the smallest offset stays. Messages of no known run count as one run.
    """
    place = ["topic", "partition", "offset"]
    runs = read_table(spark, data_dir, RUNS).groupBy(*place).agg(F.min("run_id").alias("_run"))
    payload = ["topic", "partition", "key", "value"]
    msgs = messages(spark, data_dir)
    # Both windows use the shuffle by payload.
    sent = msgs.join(runs, place, "left").select(*msgs.columns, "_run").repartition(*payload)
    sent = sent.withColumn("_copy", F.row_number().over(Window.partitionBy(*payload, "_run").orderBy("offset")))
    sent = sent.withColumn("_sent", F.row_number().over(Window.partitionBy(*payload, "_copy").orderBy("offset")))
    return sent.filter("_sent = 1").select(*msgs.columns)
