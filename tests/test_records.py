"""CSV exports to typed records: quoting, Latin-1, header matching, missing tokens, numbers."""

import math

import pytest
from pyspark.sql import functions as F
from retailflow.functions.enrich import invoice_time

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def export(spark, files: dict[str, list[bytes | str]]):
    """An export lines table of made-up CSV files (name -> lines, header first)."""
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines):
            raw = line if isinstance(line, bytes) else line.encode("latin-1")
            rows.append((name, i, raw))
    return spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def by_line(df):
    return {(r.file_name, r.line_no): r for r in df.collect()}


@pytest.mark.parametrize("text,expected", [
    ("01/02/2011 08:05", "2011-01-02 08:05:00"),
    ("12/1/2010 8:26", "2010-12-01 08:26:00"),
    ("2/30/2011 8:26", None), ("12/1/10 8:26", None), ("12/1/2010 8:26:00", None),
    ("nan", None), (" 12/1/2010 8:26", None), ("2010-12-01 08:26", None), ("12/1/2010 24:00", None),
])
def test_invoice_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    lenient = df.select(F.date_format(invoice_time("d", strict=False), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert lenient == expected
    if expected is None:
        with pytest.raises(Exception, match="unparseable InvoiceDate"):
            df.select(invoice_time("d")).collect()


def test_line_total_is_unrounded(spark):
    from retailflow.functions.enrich import line_total

    df = spark.createDataFrame([(6, 2.55), (6, 1.85), (-2, 1.5), (3, float("nan"))], "Quantity int, UnitPrice double")
    got = [r[0] for r in df.select(line_total()).collect()]
    assert got[:3] == [15.299999999999999, 11.100000000000001, -3.0] and math.isnan(got[3])


def test_export_table_scan_counts(spark, small_dir):
    from retailflow.plans import records as jobs

    lines = spark.read.parquet(f"{small_dir}/export_lines.parquet")
    data_lines = lines.filter(F.col("line_no") > 0).count()
    assert jobs.csv_scan(spark, small_dir).count() == data_lines
    assert jobs.normalize_records(spark, small_dir).count() == data_lines


def test_dates_with_a_line_break_do_not_parse(spark):
    df = spark.createDataFrame([("1/2/2023 8:00\n",), ("1/2/2023 8:00\r",), ("1/2/2023 8:00",)], "d string")
    assert [r[0] is None for r in df.select(invoice_time("d", strict=False)).collect()] == [True, True, False]
