"""Landing jobs over the tables of one data folder: (spark, data_dir) -> DataFrame.

Each function runs a job end to end against the tables in `data_dir` (the
message topic as a message table, the CSV exports as export lines) and
returns what the job landed, read back from the output root. Outputs and
checkpoints go to fresh folders under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.schema import ENRICHED_SCHEMA, LANDED_RECORD_SCHEMA, RECORD_FIELDS
from retailflow.session import read_table, table_path, work_dir
from retailflow.operators.joins import join_null_safe
from retailflow.sources import lake, message_table
from retailflow.streaming import archive, ingest
from retailflow.streaming.landing import AVAILABLE_NOW, DEFAULT_TRIGGER, await_done, drain

TOPIC_TABLE = "invoice_messages"
EXPORT_TABLE = "export_lines"
POSITIONS_TABLE = "stream_positions"


def topic_path(data_dir: str) -> str:
    return table_path(data_dir, TOPIC_TABLE)


def land_enriched(spark: SparkSession, source: str, trigger: dict | None = None,
                  max_messages_per_step: int | None = None, strict_dates: bool = True,
                  name: str = "enriched") -> tuple[str, str]:
    """Run the enriched ingest over a message table until it has taken everything."""
    out, cp = work_dir(spark, f"{name}-out"), work_dir(spark, f"{name}-cp")
    stream = message_table.stream_messages(spark, source, max_messages_per_step)
    query = ingest.start_enriched_ingest(stream, out, cp, trigger=trigger or AVAILABLE_NOW,
                                         strict_dates=strict_dates, query_name=f"{name}-ingest")
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        await_done(query)
    else:
        drain(query)
    return out, cp


def land_archive(spark: SparkSession, source: str, trigger: dict | None = None,
                 max_messages_per_step: int | None = None, name: str = "archive",
                 positions: dict[int, int] | None = None) -> tuple[str, str]:
    """Run the raw archive over a message table until it has taken everything."""
    out, cp = work_dir(spark, f"{name}-out"), work_dir(spark, f"{name}-cp")
    stream = message_table.stream_messages(spark, source, max_messages_per_step)
    if positions:
        stream = message_table.from_positions(stream, positions)
    query = archive.start_raw_archive(spark, stream, out, cp, trigger=trigger or AVAILABLE_NOW,
                                      query_name=f"{name}-archive")
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        await_done(query)
    else:
        drain(query)
    return out, cp


def enriched_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic landed as enriched, Country-partitioned Parquet, read back at its root.

    A bounded run: the ingest (whose continuous cadence is a 10-second trigger)
    takes everything available once and stops.
    """
    out, _ = land_enriched(spark, topic_path(data_dir))
    return lake.read_landed(spark, out, ENRICHED_SCHEMA)


def triggered_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched ingest on its 10-second trigger: committed as messages arrive, stopped once all are taken."""
    out, _ = land_enriched(spark, topic_path(data_dir), trigger=DEFAULT_TRIGGER, name="timed")
    return lake.read_landed(spark, out, ENRICHED_SCHEMA)


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic landed unchanged through the streaming SQL insert, read back at its root.

    A bounded run over everything available; `sql_continuous_insert` runs the
    same insert on its 5-second trigger.
    """
    out, _ = land_archive(spark, topic_path(data_dir))
    return archive.read_archive(spark, out)


def verify_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed row count of the enriched dataset landed from the topic."""
    out, _ = land_enriched(spark, topic_path(data_dir))
    return lake.count_rows(spark, out, ENRICHED_SCHEMA)


def rows_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed rows and distinct invoices per Country of the raw archive."""
    out, _ = land_archive(spark, topic_path(data_dir))
    return lake.rows_per_partition(spark, out, LANDED_RECORD_SCHEMA)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """invoice_lines written partitioned by Country and read back with the record schema."""
    out = work_dir(spark, "lines-by-country")
    lake.write_partitioned(read_table(spark, data_dir, "invoice_lines").select(*RECORD_FIELDS), out)
    return lake.read_landed(spark, out, LANDED_RECORD_SCHEMA)


def partitioned_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per Country partition after appending invoice_lines partitioned by Country."""
    out = work_dir(spark, "lines-by-country")
    lake.write_partitioned(read_table(spark, data_dir, "invoice_lines").select(*RECORD_FIELDS), out)
    return lake.rows_per_partition(spark, out, LANDED_RECORD_SCHEMA, distinct_of=None)


def message_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its envelope, as a stream from the earliest offset reads it."""
    out, cp = work_dir(spark, "scan-out"), work_dir(spark, "scan-cp")
    stream = message_table.stream_messages(spark, topic_path(data_dir))
    query = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", cp).trigger(availableNow=True).start())
    await_done(query)
    return spark.read.schema(message_table.MESSAGE_SCHEMA).parquet(out)


def sql_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """SELECT * FROM ecommerce_source, run as a stream to completion."""
    archive.register_source_table(message_table.stream_messages(spark, topic_path(data_dir)))
    out, cp = work_dir(spark, "source-out"), work_dir(spark, "source-cp")
    query = (spark.sql(f"SELECT * FROM {archive.SOURCE_TABLE}").writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", cp).trigger(availableNow=True).start())
    await_done(query)
    return spark.read.schema(LANDED_RECORD_SCHEMA).parquet(out)


def sql_continuous_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's SELECT run continuously into ecommerce_sink, then read back."""
    archive.register_delay_string(spark)
    archive.register_source_table(message_table.stream_messages(spark, topic_path(data_dir)))
    target = archive.SinkTable(path=work_dir(spark, "sink-out"), checkpoint=work_dir(spark, "sink-cp"))
    query = archive.submit_insert(spark, target)
    if query.name != archive.ARCHIVE_JOB_NAME:
        raise AssertionError(f"the insert job is named {query.name!r}")
    drain(query)
    return target.read(spark)


def sql_sink_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """invoice_lines inserted into the NOT NULL-checked target, read back."""
    target = archive.SinkTable(path=work_dir(spark, "sink-batch"))
    target.insert_batch(read_table(spark, data_dir, "invoice_lines"))
    return target.read(spark)


def sql_scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """delay_string(InvoiceNo, 0.0) over invoice_lines through SQL."""
    archive.register_delay_string(spark)
    read_table(spark, data_dir, "invoice_lines").createOrReplaceTempView("invoice_lines")
    return spark.sql("SELECT InvoiceNo, delay_string(InvoiceNo, CAST(0.0 AS DOUBLE)) AS result "
                     "FROM invoice_lines")


def two_consumer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both consumers over the same topic, each with its own checkpoint and output."""
    topic = topic_path(data_dir)
    enriched_out, _ = land_enriched(spark, topic, name="fanout-enriched")
    archive_out, _ = land_archive(spark, topic, name="fanout-archive")
    messages = (ingest.flatten_payload(message_table.read_messages(spark, topic))
                .groupBy("Country").agg(F.count(F.lit(1)).alias("messages")))
    enriched = lake.rows_per_partition(spark, enriched_out, ENRICHED_SCHEMA, distinct_of=None)
    archived = lake.rows_per_partition(spark, archive_out, LANDED_RECORD_SCHEMA, distinct_of=None)
    both = join_null_safe(messages, enriched.withColumnRenamed("rows", "enriched_rows"), "Country", "full")
    return (join_null_safe(both, archived.withColumnRenamed("rows", "archive_rows"), "Country", "full")
            .select("Country", F.coalesce("messages", F.lit(0)).alias("messages"),
                    F.coalesce("enriched_rows", F.lit(0)).alias("enriched_rows"),
                    F.coalesce("archive_rows", F.lit(0)).alias("archive_rows")))


def saved_position(spark: SparkSession, data_dir: str, savepoint_id: str | None = None
                   ) -> tuple[str, dict[int, int]]:
    """Per-partition offsets of a saved position (default: the first savepoint id)."""
    positions = read_table(spark, data_dir, POSITIONS_TABLE)
    if savepoint_id is None:
        savepoint_id = positions.agg(F.min("savepoint_id")).first()[0]
    rows = (positions.filter(F.col("savepoint_id") == savepoint_id)
            .groupBy("partition").agg(F.max("offset").alias("offset")).collect())
    return savepoint_id, {int(r["partition"]): int(r["offset"]) for r in rows}


def replay_from_position(spark: SparkSession, data_dir: str, savepoint_id: str | None = None
                         ) -> DataFrame:
    """A fresh archive (new output, new checkpoint) starting at a saved position."""
    _, positions = saved_position(spark, data_dir, savepoint_id)
    out, _ = land_archive(spark, topic_path(data_dir), name="replay", positions=positions)
    return archive.read_archive(spark, out)
