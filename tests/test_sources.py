"""Connectors: Kafka options, raw CSV files, replay positions, consumer fan-out."""

import os
from collections import Counter

from pyspark.sql import functions as F

from retailflow.plans import landing, records
from retailflow.sources import kafka, message_table


def test_kafka_reader_options():
    opts = kafka.reader_options("b:9092", starting_offsets={1: 5, 0: 7}, group_id="raw-archive",
                                max_offsets_per_trigger=500)
    assert opts == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "ecommerce-transactions",
        "startingOffsets": '{"ecommerce-transactions": {"0": 7, "1": 5}}',
        "failOnDataLoss": "true",
        "kafka.group.id": "raw-archive",
        "maxOffsetsPerTrigger": "500",
    }
    assert kafka.reader_options("b:9092")["startingOffsets"] == "earliest"


def test_kafka_writer_options():
    assert kafka.writer_options("b:9092") == {
        "kafka.bootstrap.servers": "b:9092",
        "topic": "ecommerce-transactions",
        "kafka.linger.ms": "50",
        "kafka.compression.type": "snappy",
        "kafka.acks": "all",
    }


def test_split_files_publish_each_record_once(spark, tmp_path, scratch):
    # Made-up export files in two column orders, read in splits of a few lines.
    (tmp_path / "sub").mkdir()
    lines = [f"{i},A{i},x,{i % 9 + 1},1/2/2023 8:00,1.5,,France" for i in range(200)]
    (tmp_path / "a.csv").write_text("\n".join(["InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country", *lines, lines[0]]) + "\n")
    (tmp_path / "sub" / "b.csv").write_text("Country,InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice\n" + "EIRE,900,B,1,1/2/2023 9:00,2\n" * 3)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        table = scratch("topic")
        assert records.publish_folder(spark, str(tmp_path), table) == 204
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    keys = Counter(bytes(r.key).decode() for r in message_table.read_messages(spark, table).collect())
    assert keys == Counter([*map(str, range(200)), "0"]) + Counter({"900": 3})


def test_replay_takes_messages_at_or_after_the_position(spark, small_dir):
    savepoint, positions = landing.saved_position(spark, small_dir)
    msgs = spark.read.parquet(f"{small_dir}/invoice_messages.parquet")
    start = F.lit(0)
    for p, o in positions.items():
        start = F.when(F.col("partition") == p, F.lit(o)).otherwise(start)
    from retailflow.streaming.ingest import flatten_payload

    expected = flatten_payload(msgs.filter(F.col("offset") >= start))
    got = landing.replay_from_position(spark, small_dir, savepoint)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.count() < msgs.count()


def test_fanout_lands_every_message_once_per_consumer(spark, small_dir):
    rows = landing.two_consumer_fanout(spark, small_dir).collect()
    assert rows and all(r.messages == r.enriched_rows == r.archive_rows for r in rows)
    total = spark.read.parquet(f"{small_dir}/invoice_messages.parquet").count()
    assert sum(r.messages for r in rows) == total
