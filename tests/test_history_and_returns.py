"""The consolidated history, the product list and traced returns, over small tables made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from retailflow.functions.avro import encode_record
from retailflow.functions.enrich import enrich
from retailflow.plans import history, returns
from retailflow.schema import RECORD_SCHEMA
from retailflow.session import checkpoint_root, list_names

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def line(invoice, code="A", name=None, quantity=1, date="1/2/2023 8:00", price=1.0, customer=7, country="X"):
    return (invoice, code, name, quantity, date, price, customer, country)


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_history_sets_bad_lines_aside(spark, scratch):
    folder = scratch("sources")
    frame(spark, [line("l1"), line("l1"), line("l2", date="30/30/2023 8:00", country="")]).write.parquet(f"{folder}/invoice_lines.parquet")
    # Runs 1 and 2 both sent m1, which its invoice repeats; the last two payloads are deliberately unreadable.
    sent = frame(spark, [line("m1"), line("m2")]).select("InvoiceNo", encode_record().alias("value"))
    payload = {r.InvoiceNo: bytes(r.value) for r in sent.collect()}
    values = [payload["m1"], payload["m1"], payload["m2"], payload["m1"], payload["m1"], b"\x05", None]
    now = datetime(2024, 1, 1)
    spark.createDataFrame([(b"k", v, "t", 0, i, now, 0) for i, v in enumerate(values)],
                          "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
                          ).write.parquet(f"{folder}/invoice_messages.parquet")
    spark.createDataFrame([("t", 0, i, 1 if i < 3 else 2) for i in range(7)], "topic string, partition int, offset long, run_id long"
                          ).write.parquet(f"{folder}/message_runs.parquet")
    exports = [HEADER, "e1,A,,1,1/2/2023 8:00,1,7.0,X", "e2,A,,,1/2/2023 8:00,1,,X", "e3,A,,99999999999,1/2/2023 8:00,1,,X",
               "e4,A,,1,1/2/2023 8:00,2f,,X", "e5,A,,1,1/2/2023 8:00,1,x,X", "e6,A,,1,2023-01-02,1,,X"]
    spark.createDataFrame([("f", i, s.encode()) for i, s in enumerate(exports)], "file_name string, line_no int, line binary"
                          ).write.parquet(f"{folder}/export_lines.parquet")
    work = f"{checkpoint_root(spark)}/retailflow"
    earlier = set(list_names(spark, work))
    kept, aside = history.consolidate(spark, folder)
    found = sorted((r.source, r.InvoiceNo) for r in spark.read.parquet(kept).collect())
    assert found == [("exports", "e1"), ("lines", "l1"), ("lines", "l1"), ("topic", "m1"), ("topic", "m1"), ("topic", "m2")]
    bad = {(r.source, r.origin): r.reason for r in spark.read.parquet(aside).collect()}
    assert bad.keys() == {("lines", None), ("topic", "0:5"), ("topic", "0:6"), *(("exports", f"f:{i}") for i in range(2, 7))}
    assert [bad["exports", f"f:{i}"] for i in range(2, 7)] == ["missing_quantity", "bad_quantity", "bad_price", "bad_customer", "bad_date"]
    assert {(r.source, r.Country) for r in spark.read.parquet(aside).collect()} == {("lines", ""), ("topic", None), ("exports", None), ("exports", "X")}
    written = [spark.read.parquet(f"{work}/{name}") for name in set(list_names(spark, work)) - earlier]
    assert sum(table.filter("InvoiceNo = 'l1'").count() for table in written if "InvoiceNo" in table.columns) == 2  # each line once
    assert not any("value" in table.columns for table in written)  # messages are not written undecoded beside the history


def test_history_of_an_empty_topic(spark, scratch):
    folder = scratch("sources")
    frame(spark, [line("l1")]).write.parquet(f"{folder}/invoice_lines.parquet")
    for name, columns in (("invoice_messages", "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"),
                          ("message_runs", "topic string, partition int, offset long, run_id long"),
                          ("export_lines", "file_name string, line_no int, line binary")):
        spark.createDataFrame([], columns).write.parquet(f"{folder}/{name}.parquet")
    kept, aside = history.consolidate(spark, folder)
    assert [r.InvoiceNo for r in spark.read.parquet(kept).collect()] == ["l1"]
    assert spark.read.parquet(aside).isEmpty()


def test_product_names(spark):
    rows = [line("1", "A", " MUG "), line("2", "A", "MUG"), line("3", "A", "mug"), line("4", "A", "?", price=0.0), line("5", "A", "  "),
            line("6", "B", "b"), line("7", "B", "a", date="1/1/2023 8:00"), line("8", "C", "gone", -1), line("9", "nan", "x"),
            line("10", "D", "x", price=float("nan"))]
    got = {r.StockCode: r for r in history.products(enrich(frame(spark, rows))).collect()}
    assert {c: (r.name, r.other_names, r.sales_lines) for c, r in got.items()} == {
        "A": ("MUG", ["mug"], 4), "B": ("a", ["b"], 2), "C": (None, [], 0), "D": (None, [], 0)}
    assert got["B"].first_sold < got["B"].last_sold and got["C"].first_sold is None


def test_returns_take_the_first_purchases(spark):
    rows = [line("C0", quantity=-2, date="1/1/2023 8:00"), line("1", quantity=3), line("1", quantity=2), line("2", quantity=4, date="1/3/2023 8:00"),
            line("C1", quantity=-6, date="1/4/2023 8:00"), line("C2", quantity=-5, date="1/5/2023 8:00"), line("3", quantity=9, date="1/6/2023 8:00"),
            line("C3", quantity=-9, date="1/6/2023 8:00"), line("C4", "a", quantity=-1), line("C5", quantity=-1, customer=None)]
    got = returns.trace_returns(frame(spark, rows))
    assert sorted(map(tuple, got.select("StockCode", "return_invoice", F.coalesce("purchase_invoice", F.lit("-")), "units").collect())) == [
        ("A", "C0", "-", 2), ("A", "C1", "1", 5), ("A", "C1", "2", 1), ("A", "C2", "-", 2), ("A", "C2", "2", 3), ("A", "C3", "3", 9), ("a", "C4", "-", 1)]


def test_only_returned_codes_are_traced(spark):
    rows = [line("1"), line("C1", quantity=-1), line("2", "B"), line("3", customer=8), line("4", None), line("C4", None, quantity=-1), line("5", customer=None)]
    sales = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA))
    assert sorted(r.InvoiceNo for r in returns.lines_with_returns(sales).collect()) == ["1", "4", "C1", "C4"]
