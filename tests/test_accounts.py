"""Prices, cancellations and comparisons of tables, over invoice lines made up for the tests."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from retailflow.operators.multisets import multiset_differences, rows_near_differences
from retailflow.plans import prices
from retailflow.schema import RECORD_SCHEMA
from retailflow.session import work_dir


def line(invoice, code="A", quantity=1, date="1/2/2023 8:00", price=1.0, customer=7):
    return (invoice, code, None, quantity, date, price, customer, "X")


def parsed(text):
    return datetime.strptime(text, "%m/%d/%Y %H:%M")


def naive(ts):
    return ts and (ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts)


@pytest.mark.parametrize("bits", [None, 1, 12])
def test_differences_like_counters(spark, bits):
    rng = random.Random(1)
    value = lambda: (rng.choice([None, "a", "b", ""]), rng.choice([None, 1, 2]), rng.choice([0.0, -0.0, math.nan, 1.5]))
    left = [value() for _ in range(300)]
    right = [*left[3:], ("new", 1, 1.0), ("new", 1, 1.0), left[5]]
    rng.shuffle(right)
    key = lambda r: (r[0], r[1], "nan" if math.isnan(r[2]) else r[2] + 0.0)
    a, b = Counter(map(key, left)), Counter(map(key, right))
    frames = [spark.createDataFrame(rows, "s string, n int, d double").repartition(3) for rows in (left, right)]
    got = {key(r): (r.left_count, r.right_count) for r in multiset_differences(*frames, ["s", "n", "d"], leaf_bits=bits).collect()}
    assert got == {k: (a[k], b[k]) for k in a | b if a[k] != b[k]}
    assert multiset_differences(frames[0], frames[0].repartition(5), ["s", "n", "d"], leaf_bits=bits).count() == 0
    assert multiset_differences(frames[0].limit(0), frames[0].limit(0), ["s", "n", "d"]).count() == 0


def test_scattered_differences_leave_few_rows_to_count(spark):
    rows = spark.range(40000).withColumn("s", F.concat(F.lit("text "), "id"))
    damaged = rows.filter("id % 400 != 7")  # two or three rows of every large leaf are missing
    near = rows_near_differences(rows, damaged, ["id", "s"], leaf_bits=5)
    assert near[0].join(damaged, "id", "left_anti").count() == 100
    assert [side.count() < 4000 for side in near] == [True, True]


def test_list_prices_at_sales(spark, scratch):
    folder = scratch("prices")
    listed = [line("1", price=2.0), line("2", price=2.0), line("3", price=1.0), line("4", date="3/31/2023 23:59", price=5.0), line("5", date="3/01/2023 0:00", price=4.0),
              line("6", date="2/1/2023 8:00", price=math.nan), line("7", date="2/1/2023 8:00", price=-1.0), line("C8", quantity=-1, date="2/1/2023 8:00"), line("9", "007", price=9.0)]
    sales = [line("s1", date="12/31/2022 23:59"), line("s2", date="1/1/2023 0:00", price=math.nan), line("s3", date="2/28/2023 23:59"), line("s4", date="03/01/2023 00:00"),
             line("s5", date="9/1/2023 1:00"), line("s6", "7"), line("s7", "007"), line("s7", "007"), line("C9", quantity=-1)]
    for name, rows in (("invoice_lines", listed), ("account_lines", sales)):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    got = sorted((r.InvoiceNo, r.list_price, naive(r.valid_from), naive(r.valid_to)) for r in prices.price_at_sale(spark, folder).collect())
    january, march = datetime(2023, 1, 1), datetime(2023, 3, 1)
    assert got == [("s1", None, None, None), ("s2", 2.0, january, march), ("s3", 2.0, january, march), ("s4", 4.0, march, None), ("s5", 4.0, march, None),
                   ("s6", None, None, None), ("s7", 9.0, january, None), ("s7", 9.0, january, None)]


def plain_links(rows):
    """The latest sale of the same customer and code up to 30 days before each cancellation."""
    sales, cancelled = [], {}
    for invoice, code, _, quantity, date, _, customer, _ in rows:
        at = parsed(date)
        if invoice.startswith("C"):
            cancelled[customer, invoice, code] = max(at, cancelled.get((customer, invoice, code), at))
        elif not invoice.startswith("A") and quantity > 0 and customer is not None:
            sales.append((customer, code, at, invoice))
    out = set()
    for (customer, invoice, code), at in cancelled.items():
        fitting = [(t, i) for c, s, t, i in sales if (c, s) == (customer, code) and timedelta(0) <= at - t <= timedelta(days=30)]
        best = max((t for t, _ in fitting), default=None)
        out.add((customer, invoice, code, at, min((i for t, i in fitting if t == best), default=None), best))
    return out


def test_links_go_on_after_a_restart(spark, scratch):
    from retailflow.streaming.cancellations import KEYS, cancellation_events, link_cancellations
    from retailflow.streaming.landing import await_done
    from retailflow.streaming.state_tables import read_latest, start_update_log

    folder, out, checkpoint = scratch("arriving"), work_dir(spark, "links"), work_dir(spark, "links-cp")
    for rows in ([line("C1", quantity=-1, date="1/9/2023 8:00"), line("C2", "B", -1)], [line("1", date="1/3/2023 8:00")], [line("2", date="1/8/2023 8:00"), line("3", date="2/8/2023 8:00")]):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(folder)
        await_done(start_update_log(cancellation_events(spark.readStream.schema(RECORD_SCHEMA).parquet(folder)), out, checkpoint, large_state=True))
    assert {(r.cancel_invoice, r.sale_invoice) for r in link_cancellations(read_latest(spark, out, KEYS)).collect()} == {("C1", "2"), ("C2", None)}
    assert spark.read.parquet(out).count() == 5  # each batch lands only what it changed


def test_shared_customers_of_groups(spark, scratch):
    from retailflow.plans import overlap

    rows = [(f"{i}", "A", None, 1, f"{1 + i % 3}/2/2023 8:00", 1.0, None if i % 50 == 0 else i % 4000, ["X", "Y", "Z", "Y"][i % 4]) for i in range(30_000)]
    rows += [("1", "A", None, 1, "5/2/2023 8:00", 1.0, None, "Nobody")]
    folder = scratch("customers")
    spark.createDataFrame(rows, RECORD_SCHEMA).repartition(4).write.parquet(f"{folder}/invoice_lines.parquet")
    groups = {}
    for _, _, _, _, date, _, customer, country in rows:
        for key in (("country", country), ("month", f"2023-{int(date.split('/')[0]):02d}")):
            groups.setdefault(key, set()).update({customer} - {None})
    want = {(k, a, b): (groups[k, a], groups[k, b]) for k, a in groups for h, b in groups if k == h and a < b}
    got = {(r.kind, r.group_a, r.group_b): r for r in overlap.customer_overlap(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (a, b) in want.items():
        assert abs(got[key].customers_a - len(a)) <= 0.05 * len(a) and abs(got[key].customers_b - len(b)) <= 0.05 * len(b)
        assert abs(got[key].shared - len(a & b)) <= 0.05 * max(len(a), len(b))


def one_slip(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_typos_like_comparing_all_codes(spark):
    from retailflow.plans.codes import probable_typos

    rng = random.Random(4)
    codes = sorted({"".join(rng.choice("01é") for _ in range(rng.randint(0, 4))) for _ in range(60)})
    rows = [(c, rng.choice([" NAME", "NAME ", "other", "", "  ", None, "\tNAME"])) for c in codes for _ in range(rng.choice([1, 2, 15, 40]))]
    lines, names = Counter(c for c, _ in rows), {}
    for code, name in rows:
        names.setdefault(code, set()).update({(name or "").strip(" ")} - {""})
    want = {(a, b, lines[a], lines[b]) for a in codes for b in codes if lines[b] >= 10 * lines[a] and names[a] & names[b] and a != b and one_slip(a, b)}
    got = [tuple(r) for r in probable_typos(spark.createDataFrame(rows, "StockCode string, Description string").repartition(3)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_return_curve_by_hand(spark, scratch):
    from retailflow.plans import accounts

    # Two come back after 3 days, one after 10; one waits for 5 days and one for 30 until the last line, a cancellation.
    rows = [line("1", date="1/1/2023 8:00", customer=1), line("2", date="1/4/2023 8:00", customer=1), line("2", date="1/4/2023 8:00", customer=1), line("9", date="1/9/2023 8:00", customer=1),
            line("3", date="1/2/2023 23:59", customer=2), line("4", date="1/5/2023 0:00", customer=2), line("5", date="1/1/2023 8:00", customer=3), line("6", date="1/11/2023 8:00", customer=3),
            line("7", date="1/26/2023 8:00", customer=4), line("8", date="1/1/2023 8:00", customer=5), line("C8", date="1/3/2023 8:00", customer=5), line("A8", date="1/3/2023 8:00", customer=6),
            line("C1", date="1/31/2023 8:00", customer=None), line("9", date="1/30/2023 8:00", customer=None)]
    folder = scratch("returns")
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{folder}/account_lines.parquet")
    got = sorted(tuple(r) for r in accounts.repeat_purchase_curve(spark, folder).collect())
    assert got == [(3, 5, 2, pytest.approx(0.4)), (10, 2, 1, pytest.approx(0.7))]


def test_level_shifts_like_trying_all_cuts():
    from itertools import combinations

    import numpy as np

    from retailflow.plans.accounts import level_shifts

    rng = np.random.default_rng(5)
    for n in [*range(1, 9), *[16] * 20]:
        for series in (rng.integers(0, 4, n) + np.repeat([0, 6], [n // 2, n - n // 2]), np.zeros(n), np.repeat([0, 9, 0], [n // 3, n // 3, n - 2 * (n // 3)])):
            series = series.astype(float)
            noise = 3 * math.log(n) * np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0
            options = []
            for k in range(n // 4 + 1):
                for cuts in combinations(range(1, n), k):
                    edges = [0, *cuts, n]
                    if not cuts or min(np.diff(edges)) >= 4:
                        options.append((round(sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + noise * k, 6), k, list(cuts)))
            assert level_shifts(series) == min(options)[2]


def test_change_points_of_products(spark, scratch):
    from retailflow.plans import accounts

    monday = datetime(2023, 1, 2)
    date = lambda w: (monday + timedelta(weeks=w, days=w % 7)).strftime("%m/%d/%Y 8:00")
    rows = [line(f"{w}", "UP", 5 if w < 10 else 50, date(w)) for w in range(20)] + [line(f"{w}", "GONE", 8, date(w)) for w in range(6)] + [line(f"{w}", "EVEN", 3, date(w)) for w in range(20)]
    rows += [line("C1", "EVEN", -900, date(19))]
    folder = scratch("weeks")
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{folder}/account_lines.parquet")
    got = {tuple(r) for r in accounts.demand_change_points(spark, folder).collect()}
    assert got == {("UP", (monday + timedelta(weeks=10)).date(), 5.0, 50.0), ("GONE", (monday + timedelta(weeks=6)).date(), 8.0, 0.0)}


def test_sequences_like_plain_search(spark):
    from itertools import product

    from retailflow.plans.accounts import followed_sequences

    rng = random.Random(6)
    rows = [(c, f"2023-01-{rng.randint(1, 6):02d}", rng.choice("AABBCDE")) for c in range(30) for _ in range(rng.randint(1, 7))]
    days = {}
    for customer, day, code in rows:
        days.setdefault(customer, {}).setdefault(day, set()).add(code)

    def follows(customer, items):
        at = 0
        for day in sorted(days[customer]):
            if at < len(items) and items[at] in days[customer][day]:
                at += 1
        return at == len(items)

    want = {}
    for k in (2, 3, 4):
        for items in product("ABCDE", repeat=k):
            n = sum(follows(c, items) for c in days)
            if n >= 5:
                want[items] = n
    purchases = spark.createDataFrame(rows, "CustomerID long, day string, StockCode string").withColumn("day", F.to_date("day"))
    got = {tuple(r["items"]): (r.customers, r.support) for r in followed_sequences(purchases, 5, 0.01).collect()}
    assert got == {k: (n, n / len(days)) for k, n in want.items()} and len(want) > 5
    assert followed_sequences(purchases.limit(0)).count() == 0
