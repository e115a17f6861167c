"""Enriched ingest: the message stream landed with invoice time and line total.

messages -> decode payload -> flatten to the eight record columns -> add
InvoiceDateParsed and TotalAmount -> Parquet partitioned by Country.

Every step is a narrow projection, so each micro-batch is one stage with no
shuffle; Catalyst collapses the projections and the payload is decoded once
per row, on the executors, in Arrow batches. Nothing is filtered or
deduplicated: a resent message lands again, as the topic holds it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.avro import decode_record
from retailflow.functions.enrich import enrich
from retailflow.schema import ENRICHED_FIELDS, RECORD_FIELDS
from retailflow.streaming.landing import start_landing


def flatten_payload(messages: DataFrame) -> DataFrame:
    """The eight decoded record columns of each message; the envelope is dropped."""
    return messages.select(decode_record(messages["value"]).alias("record")).select(
        *[f"record.{name}" for name in RECORD_FIELDS])


def enriched_records(messages: DataFrame, strict_dates: bool = True) -> DataFrame:
    """Decoded records with InvoiceDateParsed and TotalAmount (batch or stream)."""
    return enrich(flatten_payload(messages), strict_dates=strict_dates).select(*ENRICHED_FIELDS)


def start_enriched_ingest(messages: DataFrame, output: str, checkpoint: str,
                          trigger: dict | None = None, strict_dates: bool = True,
                          query_name: str = "enriched-ingest") -> StreamingQuery:
    """Start landing a message stream as enriched, Country-partitioned Parquet."""
    return start_landing(enriched_records(messages, strict_dates), output, checkpoint,
                         trigger=trigger, query_name=query_name)
