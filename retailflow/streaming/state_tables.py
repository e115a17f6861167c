"""Result tables of continuously updated streaming aggregates.

A streaming aggregate without a watermark (every message counts, however
late) can only emit *updated* rows. `start_update_log` lands each micro-batch's
updated rows in its own folder `batch=<id>` of a Parquet table, overwriting
that folder if the batch is replayed after a failure, so the table is
exactly-once per batch id. The current result is the newest row of each key
(`read_latest`). Aggregation state lives in the query's checkpoint, so a
restart continues from it. State that grows with the data, rather than with a
fixed vocabulary, is kept in RocksDB, which holds it on disk and not on the heap.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB. A query takes its settings when it starts."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def start_update_log(aggregated: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     query_name: str | None = None, large_state: bool = False) -> StreamingQuery:
    """Start an update-mode query whose changed rows land per micro-batch. `large_state` keeps its state on disk."""

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(land)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if query_name:
        writer = writer.queryName(query_name)
    with state_on_disk(aggregated.sparkSession) if large_state else nullcontext():
        return writer.start()


def read_latest(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The newest row of every key across the landed batches."""
    log = spark.read.parquet(output)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
