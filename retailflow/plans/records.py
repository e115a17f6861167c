"""Record-level jobs: CSV exports to typed records, payload encoding and decoding.

Each function takes (spark, data_dir), reads the tables it needs from that
folder and returns a DataFrame; jobs that publish or land write to fresh
folders under the session's checkpoint root first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import records
from retailflow.functions.avro import check_record, decode_record, encode_record
from retailflow.functions.enrich import invoice_time, line_total as total_of, message_key as key_of
from retailflow.schema import ENRICHED_SCHEMA, LANDED_RECORD_SCHEMA, RECORD_FIELDS
from retailflow.session import read_table, table_path, work_dir
from retailflow.sources import lake, message_table
from retailflow.sources.csv_exports import export_lines_from_files, header_width, scan_export_lines
from retailflow.streaming import archive, ingest
from retailflow.streaming.landing import AVAILABLE_NOW, await_done

log = logging.getLogger(__name__)

LINES = "invoice_lines"
TOPIC = "invoice_messages"
EXPORTS = "export_lines"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES).select(*RECORD_FIELDS)


# ------------------------------------------------------------- CSV exports


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields of every data line of the exports, matched by header name."""
    return scan_export_lines(read_table(spark, data_dir, EXPORTS))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every export data line, with file_name and line_no."""
    return records.normalize(csv_scan(spark, data_dir))


def nullify_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description and CustomerID of every export data line, missing tokens as null."""
    return records.nullify_optional(csv_scan(spark, data_dir))


def required_field_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines failing a required-field rule, one row per line and rule.

    The failures are also written to a quarantine table; passing lines stay
    publishable.
    """
    failures = records.quarantine_reasons(csv_scan(spark, data_dir))
    out = work_dir(spark, "quarantine")
    failures.write.mode("append").parquet(out)
    return spark.read.parquet(out).select("file_name", "line_no", "reason", "value")


def parse_invoice_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized export dates with their timestamp, null where the text does not parse."""
    return normalize_records(spark, data_dir).select(
        "file_name", "line_no", "InvoiceDate",
        invoice_time("InvoiceDate", strict=False).alias("InvoiceDateParsed"))


# ------------------------------------------------------------- scalar columns


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """InvoiceDate of every line with its UTC timestamp; unparseable text fails the job."""
    return lines(spark, data_dir).select(
        "InvoiceDate", invoice_time("InvoiceDate", strict=True).alias("InvoiceDateParsed"))


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity times UnitPrice of every line, signed and unrounded."""
    return lines(spark, data_dir).select("InvoiceNo", "Quantity", "UnitPrice",
                                         total_of().alias("TotalAmount"))


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTF-8 message key of every line."""
    return lines(spark, data_dir).select("InvoiceNo", key_of().alias("key"))


# ------------------------------------------------------------- payloads


def avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare Avro payload of every line, beside its InvoiceNo."""
    return lines(spark, data_dir).select("InvoiceNo", encode_record().alias("value"))


def avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every message payload, by partition and offset; bad payloads fail."""
    messages = read_table(spark, data_dir, TOPIC)
    return messages.select("partition", "offset", decode_record(F.col("value")).alias("r")).select(
        "partition", "offset", *[f"r.{n}" for n in RECORD_FIELDS])


def avro_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line encoded and decoded again."""
    encoded = lines(spark, data_dir).select(encode_record().alias("value"))
    return encoded.select(decode_record(F.col("value")).alias("r")).select(
        *[f"r.{n}" for n in RECORD_FIELDS])


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight decoded record columns of every message, without the envelope."""
    return ingest.flatten_payload(read_table(spark, data_dir, TOPIC))


def payload_decode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message checked: ok and decoded fields, or a reason; bad ones quarantined."""
    messages = read_table(spark, data_dir, TOPIC)
    checked = messages.select("partition", "offset", check_record(F.col("value")).alias("c")).select(
        "partition", "offset", "c.ok", "c.reason", *[f"c.{n}" for n in RECORD_FIELDS])
    out = work_dir(spark, "payload-check")
    checked.write.parquet(out)
    result = spark.read.parquet(out)
    quarantine = work_dir(spark, "payload-quarantine")
    result.filter(~F.col("ok")).write.parquet(quarantine)
    log.info("bad payloads are in %s", quarantine)
    return result


# ------------------------------------------------------------- publishing


def record_messages(text_fields: DataFrame) -> DataFrame:
    """(key, value) of every export data line, normalized as the publisher sends it."""
    typed = records.normalize(text_fields, keep=())
    return typed.select(key_of().alias("key"), encode_record().alias("value"))


def publish_exports(spark: SparkSession, data_dir: str, table: str,
                    max_messages_per_file: int | None = None) -> int:
    """Publish every export data line to a message table; returns the delivered count."""
    published = message_table.publish(record_messages(csv_scan(spark, data_dir)), table,
                                      max_messages_per_file=max_messages_per_file)
    log.info("published %d messages to %s", published, table)
    return published


def publish_folder(spark: SparkSession, folder: str, table: str) -> int:
    """Publish every record of the raw CSV files under `folder`; returns the delivered count."""
    published = message_table.publish(record_messages(scan_export_lines(export_lines_from_files(spark, folder))), table)
    log.info("published %d messages of %s to %s", published, folder, table)
    return published


def csv_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exports published as keyed messages, read back as (key, value)."""
    table = work_dir(spark, "topic")
    publish_exports(spark, data_dir, table)
    return message_table.read_messages(spark, table).select("key", "value")


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """invoice_lines published as keyed messages, read back as (key, value)."""
    table = work_dir(spark, "topic")
    messages = lines(spark, data_dir).select(key_of().alias("key"), encode_record().alias("value"))
    message_table.publish(messages, table)
    return message_table.read_messages(spark, table).select("key", "value")


def publish_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered when publishing the exports, counted per published batch."""
    counts = publish_stream(spark, table_path(data_dir, EXPORTS), work_dir(spark, "topic"))
    return spark.createDataFrame([(counts[-1] if counts else 0,)], "published bigint")


def publish_stream(spark: SparkSession, exports: str, table: str, files_per_batch: int = 1
                   ) -> list[int]:
    """Publish an export lines table batch by batch; returns the running count after each.

    The export lines are read as a file stream (`files_per_batch` files per
    micro-batch). Each micro-batch is spread over all cores, as a file may be
    readable by one task only, parsed with the headers of the whole
    export table, which are read once and saved, normalized, encoded and
    appended to the message table, and the running total is logged.
    """
    everything = spark.read.parquet(exports)
    saved = work_dir(spark, "export-headers")
    everything.filter(F.col("line_no") == 0).write.parquet(saved)
    headers = spark.read.schema(everything.schema).parquet(saved)
    width = header_width(headers)
    running: list[int] = []

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.filter(F.col("line_no") > 0).repartition(spark.sparkContext.defaultParallelism)
        data = lines.unionByName(headers)
        typed = records.normalize(scan_export_lines(data, width=width), keep=())
        sent = message_table.publish(
            typed.select(key_of().alias("key"), encode_record().alias("value")), table)
        running.append((running[-1] if running else 0) + sent)
        log.info("published batch %d: %d messages, %d so far", batch_id, sent, running[-1])

    stream = (spark.readStream.schema(everything.schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(message_table.stream_path(spark, exports)))
    query = (stream.writeStream.foreachBatch(publish_batch)
             .option("checkpointLocation", work_dir(spark, "publish-cp"))
             .trigger(availableNow=True).start())
    await_done(query)
    return running


def enriched_ingest_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exports published, then landed enriched; bad dates give a null timestamp."""
    table = work_dir(spark, "topic")
    publish_exports(spark, data_dir, table)
    out, cp = work_dir(spark, "lenient-out"), work_dir(spark, "lenient-cp")
    query = ingest.start_enriched_ingest(message_table.stream_messages(spark, table), out, cp,
                                         trigger=AVAILABLE_NOW, strict_dates=False, query_name=None)
    await_done(query)
    return lake.read_landed(spark, out, ENRICHED_SCHEMA)


def export_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports published, archived through the SQL insert, and checked against the count."""
    table = work_dir(spark, "topic")
    published = publish_exports(spark, data_dir, table)
    out, cp = work_dir(spark, "archive-out"), work_dir(spark, "archive-cp")
    query = archive.start_raw_archive(spark, message_table.stream_messages(spark, table), out, cp,
                                      trigger=AVAILABLE_NOW, query_name=None)
    await_done(query)
    landed = lake.row_count(spark, out, LANDED_RECORD_SCHEMA)
    if landed != published:
        raise AssertionError(f"archive holds {landed} rows but {published} messages were published")
    return archive.read_archive(spark, out)
