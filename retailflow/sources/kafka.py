"""The Kafka transport, through Spark's stock Kafka connector.

These functions only assemble connector options; they need the
`spark-sql-kafka-0-10` package on the cluster. Rows have the same envelope
columns as a message table, so every job here runs unchanged on either
transport.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.schema import DEFAULT_TOPIC

# Producer settings of the invoice publisher: 50 ms linger, Snappy compression.
PRODUCER_LINGER_MS = 50
# The offset that stands for the earliest one.
EARLIEST = -2
PRODUCER_COMPRESSION = "snappy"


def reader_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                   starting_offsets: str | dict = "earliest", group_id: str | None = None,
                   max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True,
                   partitions: int = 0) -> dict[str, str]:
    """Options of a Kafka stream read: subscribe from the earliest offsets by default.

    `starting_offsets` may be a {partition: offset} mapping taken from a saved
    position. Spark wants every partition listed, so with `partitions`, the
    topic's number of partitions, those left out start at the earliest offset.
    """
    if isinstance(starting_offsets, dict):
        starting = json.dumps({topic: {str(p): int(o) for p, o in sorted((dict.fromkeys(range(partitions), EARLIEST) | starting_offsets).items())}})
    else:
        starting = starting_offsets
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def writer_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                   linger_ms: int = PRODUCER_LINGER_MS,
                   compression: str = PRODUCER_COMPRESSION) -> dict[str, str]:
    """Options of a Kafka write; the connector fails the task on an undelivered message."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.linger.ms": str(linger_ms),
        "kafka.compression.type": compression,
        "kafka.acks": "all",
    }


def stream_topic(spark: SparkSession, bootstrap_servers: str, **kwargs) -> DataFrame:
    return spark.readStream.format("kafka").options(**reader_options(bootstrap_servers, **kwargs)).load()


def publish(messages: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC, **kwargs) -> int:
    """Write keyed messages (key, value) to a Kafka topic; returns the delivered count."""
    from pyspark.sql import Observation

    obs = Observation("kafka_publish")
    (messages.select("key", "value").observe(obs, F.count(F.lit(1)).alias("published"))
     .write.format("kafka").options(**writer_options(bootstrap_servers, topic, **kwargs)).save())
    return int(obs.get.get("published") or 0)
