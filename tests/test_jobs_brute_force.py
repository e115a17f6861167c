"""Whole jobs checked against plain Python versions of the same rules on the small tables."""

import csv
import io
import math
import struct
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from retailflow.plans import landing, topic
from tests.test_codec import plain_decode

FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
          "CustomerID", "Country"]


def _varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _string(s: str) -> bytes:
    raw = s.encode("utf-8")
    return _varint(len(raw)) + raw


def plain_encode(rec) -> bytes:
    inv, stock, desc, qty, date, price, cust, country = rec
    out = _string(inv) + _string(stock)
    out += b"\x00" if desc is None else b"\x02" + _string(desc)
    out += _varint(qty) + _string(date)
    out += struct.pack("<d", float("nan") if math.isnan(price) else price)
    out += b"\x00" if cust is None else b"\x02" + _varint(cust)
    return out + _string(country)


def _trunc(text: str) -> int:
    from decimal import Decimal

    return int(Decimal(text))


def _parse_date(text):
    d, t = text.split(" ")
    m, day, y = (int(x) for x in d.split("/"))
    h, mi = (int(x) for x in t.split(":"))
    return datetime(y, m, day, h, mi, tzinfo=timezone.utc)


def decoded_messages(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/invoice_messages.parquet").collect()
    return [(r.partition, r.offset, r.timestamp, plain_decode(bytes(r.value))) for r in rows]


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def test_enriched_ingest_matches_plain_version(spark, small_dir):
    expected = Counter()
    for _, _, _, rec in decoded_messages(spark, small_dir):
        total = float(rec[3]) * rec[5]
        expected[rec + (_parse_date(rec[4]).isoformat(), "NaN" if math.isnan(total) else total)] += 1
    got = Counter()
    for r in landing.enriched_ingest(spark, small_dir).collect():
        total = r.TotalAmount
        got[tuple(r[:8]) + (_utc(r.InvoiceDateParsed).isoformat(), "NaN" if math.isnan(total) else total)] += 1
    norm = lambda c: Counter({tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in k): n
                              for k, n in c.items()})
    assert norm(got) == norm(expected)


def test_late_arrivals_match_plain_version(spark, small_dir):
    by_part = defaultdict(list)
    for p, o, _, rec in decoded_messages(spark, small_dir):
        by_part[p].append((o, rec[0], _parse_date(rec[4])))
    expected = set()
    for p, items in by_part.items():
        best = None
        for o, inv, t in sorted(items):
            if best is not None and best - t > timedelta(hours=24):
                expected.add((p, o, inv, (best - t).total_seconds() / 3600))
            best = t if best is None else max(best, t)
    got = {(r.partition, r.offset, r.InvoiceNo, r.delay_hours) for r in topic.late_arrivals(spark, small_dir).collect()}
    assert got == expected


def test_dedup_keeps_each_line_once(spark, small_dir):
    runs = {(r.partition, r.offset): r.run_id for r in spark.read.parquet(f"{small_dir}/message_runs.parquet").collect()}
    rows = spark.read.parquet(f"{small_dir}/invoice_messages.parquet").collect()
    copies, lines = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        payload = (r.partition, r.key and bytes(r.key), r.value and bytes(r.value))
        copies[payload, runs.get((r.partition, r.offset))] += 1
        lines.setdefault((payload, copies[payload, runs.get((r.partition, r.offset))]), (r.partition, r.offset))
    got = [(r.partition, r.offset) for r in topic.dedup_resent_messages(spark, small_dir).collect()]
    assert sorted(got) == sorted(lines.values()) and len(got) < len(rows)
