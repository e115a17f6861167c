"""Values of publishing, scanning and landing jobs against plain Python, on small tables made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailflow.functions.avro import encode_record
from retailflow.functions.enrich import message_key
from retailflow.plans import landing, records
from retailflow.schema import RECORD_SCHEMA
from retailflow.session import work_dir
from retailflow.sources import message_table

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
EXPORTS = {"a.csv": [HEADER, '1,007,"tea, green",6,12/1/2010 8:26,2.5,17850.0,United Kingdom', "2,B,NA,-1,1/2/2011 0:05,1,,EIRE"],
           "b.csv": ["Country,SalesChannel,InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice", ",web,3,C,2,2/3/2011 9:00,"],
           "c.csv": [HEADER], "d.csv": [HEADER, *["4,D,x,1,2/3/2011 9:00,1,5,X"] * 3]}
LINES = [("1", "007", "tea, green", 6, "12/1/2010 8:26", 2.5, 17850, "United Kingdom"), ("2", "B", None, -1, "1/2/2011 0:05", 1.0, None, "EIRE"),
         ("3", "C", None, 2, "2/3/2011 9:00", "nan", None, "nan"), *[("4", "D", "x", 1, "2/3/2011 9:00", 1.0, 5, "X")] * 3]


def rows_of(df):
    return Counter(tuple("nan" if v != v else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark):
    path = work_dir(spark, "small-tables")
    for name, lines in EXPORTS.items():  # a file each, so that a stream takes them one by one
        rows = [(name, i, bytearray(text.encode("latin-1"))) for i, text in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no int, line binary").coalesce(1).write.mode("append").parquet(f"{path}/export_lines.parquet")
    lines = spark.createDataFrame([tuple(float("nan") if v == "nan" and i == 5 else v for i, v in enumerate(r)) for r in LINES], RECORD_SCHEMA)
    message_table.publish(lines.select(message_key().alias("key"), encode_record().alias("value")), f"{path}/invoice_messages.parquet")
    return path


def test_published_lines_are_counted_batch_by_batch(spark, folder):
    table = work_dir(spark, "topic")
    running = records.publish_stream(spark, f"{folder}/export_lines.parquet", table)
    steps = Counter(b - a for a, b in zip([0, *running], running))
    assert running == sorted(running) and steps == Counter([2, 1, 0, 3])
    messages = rows_of(message_table.read_messages(spark, table).select("key", "value"))
    assert messages == rows_of(message_table.read_messages(spark, f"{folder}/invoice_messages.parquet").select("key", "value"))
    assert records.publish_count(spark, folder).collect() == [(6,)]


def test_one_large_file_is_published_by_several_tasks(spark, scratch):
    exports, table = scratch("one-file"), scratch("topic")
    rows = [("a.csv", i, bytearray(text.encode())) for i, text in enumerate([HEADER, *[f"{n},A,x,1,2/3/2011 9:00,1,5,X" for n in range(40)]])]
    spark.createDataFrame(rows, "file_name string, line_no int, line binary").coalesce(1).write.parquet(exports)
    assert records.publish_stream(spark, exports, table) == [40]
    assert message_table.read_messages(spark, table).select(F.input_file_name()).distinct().count() > 1


def test_topic_is_scanned_and_landed_unchanged(spark, folder):
    topic = rows_of(message_table.read_messages(spark, f"{folder}/invoice_messages.parquet"))
    assert rows_of(landing.message_stream_scan(spark, folder)) == topic and sum(topic.values()) == 6
    for job in (landing.sql_source_table, landing.sql_continuous_insert, records.export_to_archive):
        assert rows_of(job(spark, folder)) == Counter(LINES), job.__name__


def test_both_cadences_land_the_same(spark, folder):
    timed = rows_of(landing.triggered_ingest(spark, folder))
    assert timed == rows_of(landing.enriched_ingest(spark, folder)) and sum(timed.values()) == 6


def test_number_too_large_for_its_field(spark, folder):
    for field in ("1e21", "99999999999", "1e9999"):
        bad = [("x", 0, bytearray(HEADER.encode())), ("x", 1, bytearray(f"1,A,x,{field},1/1/2023 8:00,1,5,X".encode()))]
        path = work_dir(spark, "bad")
        spark.createDataFrame(bad, "file_name string, line_no int, line binary").write.parquet(f"{path}/export_lines.parquet")
        with pytest.raises(Exception, match="Quantity is"):
            records.normalize_records(spark, path).collect()


def test_publish_is_resumed_where_it_broke_off(spark, folder):
    from retailflow.plans.resume import publish_missing

    exports, table = spark.read.parquet(f"{folder}/export_lines.parquet"), work_dir(spark, "resumed")
    whole = rows_of(message_table.read_messages(spark, f"{folder}/invoice_messages.parquet").select("key", "value"))
    first = exports.filter("file_name != 'b.csv' AND line_no < 3")  # also one of three equal lines is missing then
    assert [publish_missing(lines, table) for lines in (first, exports, exports)] == [(0, 4), (4, 2), (6, 0)]
    assert rows_of(message_table.read_messages(spark, table).select("key", "value")) == whole
    bad = exports.unionByName(spark.createDataFrame([("a.csv", 9, bytearray(b"9,A,x,,1/1/2023 8:00,1,5,X"))], exports.schema))
    with pytest.raises(Exception, match="Quantity is missing"):
        publish_missing(bad, table)
    assert message_table.read_messages(spark, table).count() == 6


def test_old_and_new_records_land_together(spark, folder):
    from retailflow.plans.upgrade import record_upgrade, versioned_records
    from retailflow.schema import CHANNEL_TOPIC

    got = rows_of(record_upgrade(spark, folder))
    assert got == Counter([(*r, None, 1) for r in LINES] + [(*r, "web" if r[0] == "3" else None, 2) for r in LINES])
    old = message_table.read_messages(spark, f"{folder}/invoice_messages.parquet")
    for wrong in (old.withColumn("topic", F.lit(CHANNEL_TOPIC)), old.withColumn("value", F.concat("value", F.lit(b"\0")))):  # too short for version 2, too long for 1
        with pytest.raises(Exception, match="not a valid Avro datum"):
            versioned_records(wrong).collect()
