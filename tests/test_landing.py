"""Exactly-once landing: restarts on the same pair, refused pairs, commit-log reads, counts."""

import os

import pytest

from retailflow.functions.avro import encode_record
from retailflow.functions.enrich import message_key
from retailflow.schema import ENRICHED_SCHEMA, LANDED_RECORD_SCHEMA, RECORD_SCHEMA
from retailflow.sources import lake, message_table
from retailflow.streaming import ingest
from retailflow.streaming.landing import AVAILABLE_NOW, LandingPairError, await_done


def records(spark, start, n, country="United Kingdom"):
    """Made-up invoice lines numbered from `start`; country None cycles through awkward names."""
    rows = [(f"{100000 + i}", f"{i % 7:05d}", None if i % 5 == 0 else f"ITEM {i}", (i % 9) - 2,
             f"{1 + i % 12}/{1 + i % 28}/2023 {i % 24}:{i % 60:02d}", 0.5 + i, None if i % 4 == 0 else 10100000 + i,
             ["United Kingdom", "A/B", "007", "nan", "Côte d'Ivoire"][i % 5] if country is None else country)
            for i in range(start, start + n)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def publish(spark, table, start, n, country=None):
    df = records(spark, start, n, country)
    messages = df.select(message_key().alias("key"), encode_record().alias("value")).coalesce(1)
    return message_table.publish(messages, table, max_messages_per_file=10)


def run(spark, table, out, cp, step=10):
    q = ingest.start_enriched_ingest(message_table.stream_messages(spark, table, step), out, cp,
                                     trigger=AVAILABLE_NOW, query_name=None)
    await_done(q)
    return lake.row_count(spark, out, ENRICHED_SCHEMA)


def test_restart_scenario(spark, scratch):
    table, out, cp = scratch("topic"), scratch("out"), scratch("cp")
    publish(spark, table, 0, 20)
    assert run(spark, table, out, cp) == 20
    publish(spark, table, 20, 20)
    assert run(spark, table, out, cp) == 40
    assert run(spark, table, out, cp) == 40
    landed = lake.read_landed(spark, out, ENRICHED_SCHEMA)
    assert landed.select("InvoiceNo").distinct().count() == 40
    # An uncommitted file in a partition folder is not read at the root.
    country_dir = next(d for d in os.listdir(out) if d.startswith("Country="))
    landed.limit(5).drop("Country").write.mode("append").parquet(os.path.join(out, country_dir))
    assert lake.row_count(spark, out, ENRICHED_SCHEMA) == 40
    publish(spark, table, 40, 10)
    before = sorted(os.listdir(out))
    with pytest.raises(LandingPairError, match=out):
        run(spark, table, out, scratch("new-cp"), step=100)
    assert sorted(os.listdir(out)) == before
    assert run(spark, table, out, cp) == 50


def test_partition_values_come_back_exactly(spark, scratch):
    out = scratch("lake")
    df = records(spark, 0, 25, country=None)
    lake.write_partitioned(df, out)
    back = lake.read_landed(spark, out, LANDED_RECORD_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert {r.Country for r in back.select("Country").distinct().collect()} == \
        {"United Kingdom", "A/B", "007", "nan", "Côte d'Ivoire"}


def test_missing_path_raises(spark, scratch):
    with pytest.raises(FileNotFoundError, match="does-not-exist"):
        lake.row_count(spark, scratch("does-not-exist"))


def test_step_size_is_bounded(spark, scratch):
    table, out, cp = scratch("topic"), scratch("out"), scratch("cp")
    publish(spark, table, 0, 30)
    q = ingest.start_enriched_ingest(message_table.stream_messages(spark, table, 10), out, cp,
                                     trigger=AVAILABLE_NOW, query_name=None)
    await_done(q)
    sizes = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    assert max(sizes) <= 10 and sum(sizes) == 30
    with pytest.raises(ValueError, match="more than a step"):
        message_table.stream_messages(spark, table, 5)


def test_small_steps_do_not_rewrite_the_commit_log(spark, scratch):
    table, out, cp = scratch("topic"), scratch("out"), scratch("cp")
    messages = records(spark, 0, 12, country="X").select(message_key().alias("key"), encode_record().alias("value"))
    message_table.publish(messages.coalesce(1), table, max_messages_per_file=1)
    assert run(spark, table, out, cp, step=1) == 12
    for log in (f"{out}/_spark_metadata", f"{cp}/sources/0"):
        assert {str(n) for n in range(12)} <= set(os.listdir(log))
