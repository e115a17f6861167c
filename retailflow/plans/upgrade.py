"""Add the sales channel to the transaction record, while old messages stay as they are.

Payloads carry no schema id, so the topic tells the version: new messages go to
a topic of their own, and consumers that know both read them side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions import records
from retailflow.functions.avro import decode_record, encode_record
from retailflow.functions.enrich import message_key
from retailflow.plans.records import EXPORTS, TOPIC
from retailflow.schema import CHANNEL, CHANNEL_RECORD_SCHEMA, CHANNEL_TOPIC, LANDED_RECORD_SCHEMA, RECORD_FIELDS
from retailflow.session import read_table, table_path, work_dir
from retailflow.sources import lake, message_table
from retailflow.sources.csv_exports import scan_export_lines
from retailflow.streaming.landing import AVAILABLE_NOW, await_done, start_landing

VERSIONED_SCHEMA = T.StructType([*LANDED_RECORD_SCHEMA.fields, T.StructField(CHANNEL, T.StringType(), True), T.StructField("schema_version", T.IntegerType(), True)])


def channel_messages(export_lines: DataFrame) -> DataFrame:
    """(key, value) of every export data line in version 2 of the record; without the column the channel is null."""
    columns = records.normalized_columns() | {CHANNEL: records.optional_text(F.col(CHANNEL))}
    typed = scan_export_lines(export_lines, (*RECORD_FIELDS, CHANNEL)).select(*[c.alias(n) for n, c in columns.items()])
    return typed.select(message_key().alias("key"), encode_record(CHANNEL_RECORD_SCHEMA).alias("value"))


def versioned_records(messages: DataFrame) -> DataFrame:
    """The records of messages of both versions, read as version 2, with their `schema_version`.

    A payload that is not valid in its own version fails the job.
    """
    new = F.col("topic") == CHANNEL_TOPIC
    # Each decoder sees null in place of the other version's payloads, and gives a null record for it.
    both = messages.select(F.when(new, 2).otherwise(1).alias("schema_version"), decode_record(F.when(~new, F.col("value"))).alias("old"),
                           decode_record(F.when(new, F.col("value")), CHANNEL_RECORD_SCHEMA).alias("new"))
    fields = [F.when(F.col("schema_version") == 2, F.col(f"new.{n}")).otherwise(F.col(f"old.{n}")).alias(n) for n in RECORD_FIELDS]
    return both.select(*fields, f"new.{CHANNEL}", "schema_version")


def record_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exports published with their sales channel, and landed in one dataset with the topic's older messages."""
    table, out = work_dir(spark, "channel-topic"), work_dir(spark, "versions")
    message_table.publish(channel_messages(read_table(spark, data_dir, EXPORTS)), table, topic=CHANNEL_TOPIC)
    old, new = (message_table.stream_messages(spark, path) for path in (table_path(data_dir, TOPIC), table))
    await_done(start_landing(versioned_records(old.unionByName(new)), out, work_dir(spark, "versions-cp"), trigger=AVAILABLE_NOW))
    return lake.read_landed(spark, out, VERSIONED_SCHEMA)
