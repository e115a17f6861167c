"""Payload codec: golden bytes, varint boundaries, a brute-force reader, bad payloads."""

import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailflow.functions.avro import check_record, decode_record, encode_record
from retailflow.schema import RECORD_FIELDS, RECORD_SCHEMA

# Made-up invoice lines with their payloads as the Avro library writes them.
R1 = ("700101", "31007B", "BLUE ENAMEL TRAY", 6, "3/4/2023 9:15", 4.25, 10400, "Portugal")
R2 = ("700102", "00719", "PAPER LANTERN SET", -12, "03/07/2023 09:05", 3.1, 9007199254740993, "Norway")
R3 = ("700101", "31007B", None, 300, "3/4/2023 9:15", 4.25, None, "Portugal")
R4 = ("C1", "D", "£", -1, "1/2/2023 0:05", 0.0, 0, "EIRE")

GOLDEN = {
    R1: "0c3730303130310c3331303037420220424c554520454e414d454c20545241590c1a332f342f323032332039"
        "3a3135000000000000114002c0a20110506f72747567616c",
    R2: "0c3730303130320a303037313902225041504552204c414e5445524e20534554172030332f30372f32303233"
        "2030393a3035cdcccccccccc08400282808080808080200c4e6f72776179",
    R3: "0c3730303130310c33313030374200d8041a332f342f3230323320393a313500000000000011400010506f72"
        "747567616c",
    R4: "04433102440204c2a3011a312f322f3230323320303a3035000000000000000002000845495245",
}


def _zigzag_read(buf, i):
    shift = value = 0
    while True:
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (value >> 1) ^ -(value & 1), i


def plain_decode(buf: bytes):
    """A plain reading of the record layout, one byte at a time."""
    i, out = 0, []
    for f in RECORD_SCHEMA.fields:
        if f.nullable:
            branch, i = _zigzag_read(buf, i)
            if branch == 0:
                out.append(None)
                continue
        kind = f.dataType.simpleString()
        if kind == "string":
            n, i = _zigzag_read(buf, i)
            out.append(buf[i:i + n].decode("utf-8"))
            i += n
        elif kind == "double":
            out.append(struct.unpack("<d", buf[i:i + 8])[0])
            i += 8
        else:
            v, i = _zigzag_read(buf, i)
            out.append(v)
    assert i == len(buf)
    return tuple(out)


def test_golden_payloads(spark):
    df = spark.createDataFrame(list(GOLDEN), RECORD_SCHEMA)
    got = {tuple(r[:8]): r.hex for r in
           df.select(*RECORD_FIELDS, F.lower(F.hex(encode_record())).alias("hex")).collect()}
    assert got == GOLDEN


def test_golden_payloads_decode(spark):
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in GOLDEN.values()], "value binary")
    rows = df.select(decode_record(F.col("value")).alias("r")).select("r.*").collect()
    assert set(tuple(r) for r in rows) == set(GOLDEN)


@pytest.mark.parametrize("value,expected", [
    (0, "00"), (-1, "01"), (63, "7e"), (64, "8001"), (-64, "7f"), (-65, "8101"),
    (2**31 - 1, "feffffff0f"), (-(2**31), "ffffffff0f"),
    (2**63 - 1, "feffffffffffffffff01"), (-(2**63), "ffffffffffffffffff01"),
])
def test_varint_boundaries(spark, value, expected):
    row = ("I", "S", None, 0, "D", 0.0, value, "C")
    df = spark.createDataFrame([row], RECORD_SCHEMA)
    payload = df.select(encode_record().alias("v")).first()["v"]
    # CustomerID sits after InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice.
    prefix = bytes.fromhex("0249" "0253" "00" "00" "0244") + struct.pack("<d", 0.0) + b"\x02"
    assert payload.startswith(prefix)
    assert payload[len(prefix):].hex() == expected + "0243"


def test_nan_price_is_canonical(spark):
    df = spark.createDataFrame([("I", "S", None, 1, "D", float("nan"), None, "C")], RECORD_SCHEMA)
    payload = df.select(encode_record().alias("v")).first()["v"]
    assert "000000000000f87f" in payload.hex()
    back = df.select(encode_record().alias("v")).select(decode_record(F.col("v")).alias("r")).first()
    assert math.isnan(back["r"]["UnitPrice"])


def test_required_null_fails(spark):
    df = spark.createDataFrame([(None, "S", None, 1, "D", 1.0, None, "C")],
                               "InvoiceNo string, StockCode string, Description string, Quantity int, "
                               "InvoiceDate string, UnitPrice double, CustomerID bigint, Country string")
    with pytest.raises(Exception, match="required field InvoiceNo"):
        df.select(encode_record().alias("v")).collect()


def test_bad_payloads_are_flagged_and_fail_strict_decode(spark):
    r1 = bytes.fromhex(GOLDEN[R1])
    r2 = bytes.fromhex(GOLDEN[R2])
    # Deliberately corrupted payloads, made up for this test.
    cases = {
        "truncated": r1[:-1],
        "trailing_bytes": r1 + b"\x00",
        "bad_union": r2.replace(bytes.fromhex("0222"), bytes.fromhex("0422"), 1),
        "bad_utf8": bytes.fromhex("0c35333633ff35") + r1[7:],
        "null_value": None,
    }
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "case string, value binary")
    got = {r.case: (r.ok, r.reason, r.InvoiceNo) for r in
           df.select("case", check_record(F.col("value")).alias("c")).select("case", "c.*").collect()}
    assert got == {k: (False, k, None) for k in cases}
    for k, v in cases.items():
        one = spark.createDataFrame([(v,)], "value binary")
        if v is None:
            assert one.select(decode_record(F.col("value")).alias("r")).first().r is None
            continue
        with pytest.raises(Exception, match="not a valid Avro datum"):
            one.select(decode_record(F.col("value"))).collect()


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
records = st.tuples(text, text, st.none() | text, st.integers(-(2**31), 2**31 - 1), text,
                    st.floats(allow_nan=True, allow_infinity=True), st.none() | st.integers(-(2**63), 2**63 - 1),
                    text)


@settings(max_examples=5, deadline=None)
@given(st.lists(records, min_size=1, max_size=40))
def test_round_trip_matches_plain_reader(spark, rows):
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    payloads = [r.v for r in df.select(encode_record().alias("v")).collect()]
    for row, payload in zip(rows, payloads):
        ref = plain_decode(bytes(payload))
        assert ref[:5] == row[:5] and ref[6:] == row[6:]
        assert (math.isnan(ref[5]) and math.isnan(row[5])) or ref[5] == row[5]
    back = df.select(encode_record().alias("v")).select(decode_record(F.col("v")).alias("r")).select("r.*")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_topic_payloads_match_plain_reader(spark, small_dir):
    messages = spark.read.parquet(f"{small_dir}/invoice_messages.parquet")
    rows = messages.select("value", decode_record(F.col("value")).alias("r")).collect()
    assert rows
    for row in rows:
        ref = plain_decode(bytes(row.value))
        got = tuple(row.r)
        assert got[:5] == ref[:5] and got[6:] == ref[6:]
        assert got[5] == ref[5] or (math.isnan(got[5]) and math.isnan(ref[5]))
    again = messages.select(decode_record(F.col("value")).alias("r")).select("r.*").select(
        encode_record().alias("value"))
    assert again.exceptAll(messages.select("value")).count() == 0


def test_huge_text_length_is_flagged(spark):
    # Made-up payload: a text length of 2**63 - 1, then two bytes.
    df = spark.createDataFrame([(bytearray(b"\xfe" + b"\xff" * 8 + b"\x01" + b"ab"),)], "value binary")
    row = df.select(check_record("value").alias("r")).first().r
    assert not row.ok and row.reason == "truncated"
