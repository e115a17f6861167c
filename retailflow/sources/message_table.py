"""The offline transport: a message table shaped like a Kafka topic.

A message table is a folder of Parquet files whose rows are message envelopes
(key, value, topic, partition, offset, timestamp, timestampType), the columns a
Kafka source read gives. Publishing appends new files; consumers read the
folder with Spark's file stream source, whose checkpoint records which files
each micro-batch took, so a consumer's position is its own checkpoint and two
consumers never move each other.

Publishing assigns every message of one key to the same partition (a hash of
the key bytes) and an offset that grows within the partition from run to run.
Offsets are unique and increasing but, as in a transactional Kafka topic, not
free of gaps: they come from `monotonically_increasing_id()` above the run's
base, so no shuffle or global sort is needed to number the messages.

Step sizes are bounded by files: a table written with at most F messages per
file and read with `maxFilesPerTrigger = N // F` never moves more than N
messages per micro-batch. The segment size is stored in `_segments.json`.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailflow.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA
from retailflow.session import is_file, list_names, read_text, write_text

DEFAULT_PARTITIONS = 8
SEGMENTS_FILE = "_segments.json"
RUNS_DIR = "_runs"

ENVELOPE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """All messages of a message table (or a single Parquet file of envelopes)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def segment_size(spark: SparkSession, path: str) -> int | None:
    text = read_text(spark, f"{path}/{SEGMENTS_FILE}")
    return json.loads(text)["max_messages_per_file"] if text else None


def files_per_step(spark: SparkSession, path: str, max_messages: int | None) -> int | None:
    """Files per micro-batch that keep each step at or below `max_messages` messages."""
    if max_messages is None:
        return None
    if max_messages < 1:
        raise ValueError("max_messages must be positive")
    seg = segment_size(spark, path)
    if seg is None:
        raise ValueError(f"{path} records no segment size; publish it with max_messages_per_file "
                         f"to bound steps by message count")
    if seg > max_messages:
        raise ValueError(f"{path} holds up to {seg} messages per file, more than a step of "
                         f"{max_messages}; republish it with smaller segments")
    return max(1, max_messages // seg)


def stream_messages(spark: SparkSession, path: str, max_messages_per_step: int | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The message table as a stream from its first message; every file is read once."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    files = max_files_per_trigger or files_per_step(spark, path, max_messages_per_step)
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """Path for the file stream source, which lists folders: a single file becomes a glob."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def from_positions(messages: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Messages at or after a saved position: {partition: next offset}; others from 0."""
    if not positions:
        return messages
    starts = F.create_map(*[F.lit(int(n)) for place in sorted(positions.items()) for n in place])
    return messages.filter(F.col("offset") >= F.coalesce(F.element_at(starts, F.col("partition")), F.lit(0)))


def _write_segments(spark: SparkSession, path: str, max_messages_per_file: int | None) -> None:
    if max_messages_per_file is None:
        return
    current = segment_size(spark, path)
    if current is None or current < max_messages_per_file:
        write_text(spark, f"{path}/{SEGMENTS_FILE}",
                   json.dumps({"max_messages_per_file": max(current or 0, max_messages_per_file)}))


def _next_run(spark: SparkSession, path: str) -> tuple[int, int]:
    runs = [n for n in list_names(spark, f"{path}/{RUNS_DIR}") if n.endswith(".json")]
    if not runs:
        return 0, 0
    last = max(int(n.split(".")[0]) for n in runs)
    meta = json.loads(read_text(spark, f"{path}/{RUNS_DIR}/{last:08d}.json"))
    return last + 1, int(meta["next_offset"])


def publish(messages: DataFrame, path: str, topic: str = DEFAULT_TOPIC,
            partitions: int = DEFAULT_PARTITIONS, max_messages_per_file: int | None = None) -> int:
    """Append keyed messages (key, value) to a message table; returns the delivered count.

    Each run is one Spark write job; a failed task fails the whole write, and
    nothing is deduplicated, so running it twice sends everything twice. Runs
    are numbered from the table's run markers, so one publisher writes to a
    table at a time.
    """
    spark = messages.sparkSession
    run, base = _next_run(spark, path)
    envelopes = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    obs = Observation(f"publish_{run}")
    observed = envelopes.observe(obs, F.count(F.lit(1)).alias("published"),
                                 F.max("offset").alias("last_offset"))
    writer = observed.write.mode("append")
    if max_messages_per_file:
        writer = writer.option("maxRecordsPerFile", max_messages_per_file)
    _write_segments(spark, path, max_messages_per_file)
    writer.parquet(path)
    metrics = obs.get
    published = int(metrics.get("published") or 0)
    last = metrics.get("last_offset")
    next_offset = base if last is None else int(last) + 1
    write_text(spark, f"{path}/{RUNS_DIR}/{run:08d}.json",
               json.dumps({"run": run, "published": published, "next_offset": next_offset}))
    return published


def mirror(envelopes: DataFrame, path: str, max_messages_per_file: int | None = None) -> int:
    """Copy messages with their envelopes (partition, offset, time) into a message table."""
    spark = envelopes.sparkSession
    obs = Observation("mirror")
    rows = envelopes.select(*ENVELOPE_COLUMNS)
    writer = rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append")
    if max_messages_per_file:
        writer = writer.option("maxRecordsPerFile", max_messages_per_file)
    _write_segments(spark, path, max_messages_per_file)
    writer.parquet(path)
    return int(obs.get.get("n") or 0)
