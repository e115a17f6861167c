"""Compare a landed dataset with the topic it was landed from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.avro import check_record
from retailflow.operators.multisets import multiset_differences
from retailflow.schema import RECORD_FIELDS


def topic_records(messages: DataFrame) -> DataFrame:
    """The records of all messages whose payload is valid; others are left out."""
    checked = messages.select(check_record(F.col("value")).alias("c")).filter("c.ok")
    return checked.select(*[f"c.{n}" for n in RECORD_FIELDS])


def reconcile(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Records that the topic and a landed dataset hold a different number of times, with both numbers.

    A record that is missing has a `landed_count` of 0, one that was changed on
    its way appears twice: as missing, and as landed without a message.
    """
    # A record always has a Country; an empty one comes back from its partition folder as null.
    landed = landed.withColumn("Country", F.coalesce("Country", F.lit(""))).select(*RECORD_FIELDS)
    return multiset_differences(topic_records(messages), landed, list(RECORD_FIELDS), "topic_count", "landed_count")
