"""Reports checked against their SQL statements (run by DuckDB) and brute-force Python versions."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from retailflow.plans import baskets, prices, sketches

TABLES = ("invoice_lines", "invoice_messages", "stream_positions", "account_lines")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") and v.tzinfo else v.isoformat()
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def skewed(spark):
    # Made-up rows: key "hot" holds most rows, so it spans several ranges.
    rows = [("hot" if i % 10 else f"k{i % 7}", i, float((i * 37) % 101)) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "k string, t long, v double")


def test_frequent_itemsets_and_rules_match_brute_force(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").collect()
    bags = defaultdict(set)
    for r in lines:
        if not (r.InvoiceNo.startswith("C") or r.InvoiceNo.startswith("A")):
            bags[r.InvoiceNo].add(r.StockCode)
    total = len(bags)
    need = math.ceil(0.01 * total)
    singles = Counter(c for b in bags.values() for c in b)
    frequent = {(c,): n for c, n in singles.items() if n >= need}
    got = {tuple(r.items): r.baskets for r in baskets.frequent_itemsets(spark, small_dir).collect()}
    assert {k: v for k, v in got.items() if len(k) == 1} == frequent
    pairs = Counter()
    codes = sorted(c for (c,) in frequent)
    for b in bags.values():
        present = [c for c in codes if c in b]
        for i, a in enumerate(present):
            for c in present[i + 1:]:
                pairs[(a, c)] += 1
    assert {k: v for k, v in got.items() if len(k) == 2} == {k: v for k, v in pairs.items() if v >= need}
    for r in baskets.association_rules(spark, small_dir).collect():
        items = tuple(sorted(set(r.antecedent) | {r.consequent}))
        assert r.baskets == got[items]
        assert abs(r.confidence - got[items] / got[tuple(r.antecedent)]) < 1e-12 and r.confidence >= 0.2


def test_approximations_are_within_bounds(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    exact = {(r.Country, r.month): r.c for r in lines.withColumn(
        "month", F.trunc(F.to_date(F.to_timestamp("InvoiceDate", "M/d/yyyy H:mm")), "month"))
        .groupBy("Country", "month").agg(F.countDistinct("CustomerID").alias("c")).collect()}
    for r in sketches.approx_distinct_customers(spark, small_dir).collect():
        e = exact[(r.Country, r.month)]
        assert abs(r.customers - e) <= 0.05 * e
    prices = defaultdict(list)
    for r in lines.collect():
        if not math.isnan(r.UnitPrice):
            prices[r.Country].append(r.UnitPrice)
    for r in sketches.approx_price_quantiles(spark, small_dir).collect():
        vals = prices[r.Country]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in vals) <= (q + 0.01) * n and sum(x <= v for x in vals) >= (q - 0.01) * n


def test_invoice_sample_is_whole_and_reproducible(spark, small_dir):
    a = sketches.invoice_sample(spark, small_dir)
    b = sketches.invoice_sample(spark, small_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    kept = a.select("InvoiceNo").distinct()
    assert lines.join(kept, "InvoiceNo").count() == a.count()
    countries = lines.select("Country").distinct().count()
    assert a.select("Country").distinct().count() == countries
