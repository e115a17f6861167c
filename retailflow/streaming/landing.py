"""Exactly-once landing of a stream into Country-partitioned Parquet.

Spark's file sink is exactly-once only when a checkpoint and its output stay a
pair: the checkpoint records which input each batch took, the output's commit
log (`_spark_metadata`) records which files each batch wrote, and readers at
the root see committed files only. Pairing a fresh or older checkpoint with an
output that already holds commits silently skips rows (the sink treats the
re-used batch ids as done). `start_landing` therefore checks the pair before
the query starts and refuses:

* a checkpoint with no batches against an output that already has commits;
* a checkpoint from another pairing (identity markers differ);
* a checkpoint older than the output (the output committed later batches).

The check only reads small log listings on the driver and writes nothing to
the output when it refuses.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailflow.schema import PARTITION_COLUMNS
from retailflow.session import list_names, read_text, write_text

# Processing-time cadence of the enriched ingest.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
# Run once over everything available, in as many batches as limits allow, then stop.
AVAILABLE_NOW = {"availableNow": True}

# Batches between two compactions of a landing's logs of files, unless the session sets them. A compaction writes
# all earlier entries again, so with Spark's 10 a landing in many small steps soon spends its time on them.
LOG_SETTINGS = {"spark.sql.streaming.fileSink.log.compactInterval": "100",
                "spark.sql.streaming.fileSource.log.compactInterval": "100"}

OUTPUT_MARKER = "_checkpoint_pair.json"
CHECKPOINT_MARKER = "output_pair.json"


class LandingPairError(RuntimeError):
    """A landing job was asked to write into an output paired with another checkpoint."""


def _batch_ids(names: list[str]) -> list[int]:
    ids = []
    for name in names:
        head = name.split(".")[0]
        if head.isdigit() and not name.startswith("."):
            ids.append(int(head))
    return ids


def output_batches(spark: SparkSession, output: str) -> list[int]:
    """Batch ids committed to the output's file sink log."""
    return sorted(_batch_ids(list_names(spark, f"{output}/_spark_metadata")))


def checkpoint_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """Batch ids the checkpoint planned (its offset log)."""
    return sorted(_batch_ids(list_names(spark, f"{checkpoint}/offsets")))


def check_pair(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Raise LandingPairError unless `checkpoint` may write into `output`; pair new ones."""
    out = output_batches(spark, output)
    planned = checkpoint_batches(spark, checkpoint)
    out_marker = read_text(spark, f"{output}/{OUTPUT_MARKER}")
    cp_marker = read_text(spark, f"{checkpoint}/{CHECKPOINT_MARKER}")
    if out:
        if not planned:
            raise LandingPairError(
                f"output {output} already holds commits from another checkpoint; refusing to start "
                f"with the new checkpoint {checkpoint}. Resume with the output's own checkpoint, "
                f"or land into a new output.")
        if out_marker and cp_marker and json.loads(out_marker)["pair"] != json.loads(cp_marker)["pair"]:
            raise LandingPairError(
                f"output {output} is paired with a different checkpoint than {checkpoint}")
        if out[-1] > planned[-1]:
            raise LandingPairError(
                f"output {output} has batch {out[-1]} committed but checkpoint {checkpoint} "
                f"only reaches batch {planned[-1]}: the checkpoint is older than the output")
        return
    if planned and (out_marker is None or cp_marker is None):
        if list_names(spark, f"{checkpoint}/commits"):
            raise LandingPairError(
                f"checkpoint {checkpoint} has committed batches but output {output} has none: "
                f"a checkpoint must stay with its own output")
    if out_marker is None or cp_marker is None:
        pair = uuid.uuid4().hex
        write_text(spark, f"{checkpoint}/{CHECKPOINT_MARKER}", json.dumps({"pair": pair, "output": output}))
        write_text(spark, f"{output}/{OUTPUT_MARKER}", json.dumps({"pair": pair, "checkpoint": checkpoint}))


def start_landing(df: DataFrame, output: str, checkpoint: str,
                  partition_by: tuple[str, ...] = PARTITION_COLUMNS,
                  trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start appending a stream to partitioned Parquet, after checking the pair."""
    spark = df.sparkSession
    check_pair(spark, output, checkpoint)
    for key, value in LOG_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint)
              .partitionBy(*partition_by).trigger(**(trigger or DEFAULT_TRIGGER)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a bounded (available-now) query to stop, however long it takes; re-raise its failure.

    With `timeout_s`, a query that takes longer is stopped and TimeoutError raised.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Process everything available on a running (processing-time) query, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
