"""Groups of products in baskets made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from retailflow.plans.communities import _links, product_groups


def modularity(baskets, group):
    links = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    total, degree, inside = sum(links.values()), Counter(), Counter()
    for (a, b), w in links.items():
        degree[group[a]] += w
        degree[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[g] / total - (degree[g] / (2 * total)) ** 2 for g in degree)


def test_planted_groups_are_found(spark):
    rng = random.Random(8)
    codes = [f"{g}{i}" for g in "XYZ" for i in range(12)]
    shelf = lambda g: [c for c in codes if c[0] == g]
    baskets = [set(rng.sample(shelf(rng.choice("XYZ")), 4)) | set(rng.sample(codes, 1)) for _ in range(200)] + [{"alone"}]
    rows = [(str(i), c) for i, b in enumerate(baskets) for c in b] * 2
    got = product_groups(spark.createDataFrame(rows, "InvoiceNo string, StockCode string").repartition(3)).collect()
    group = {r.StockCode: r.community for r in got}
    assert set(group) == set(codes) and len(got) == len(group)
    assert all(r.codes == list(group.values()).count(r.community) and r.community == min(c for c in group if group[c] == r.community) for r in got)
    assert modularity(baskets, group) >= modularity(baskets, {c: c[0] for c in codes}) - 0.01


def test_baskets_without_links(spark):
    rows = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B")], "InvoiceNo string, StockCode string")
    assert product_groups(rows).count() == 0 and product_groups(rows.limit(0)).count() == 0


def test_links_do_not_grow_with_the_baskets(spark):
    """The search goes over the links many times: more baskets of the same codes add weight, not rows."""
    def links(copies):
        rows = [(f"{k}-{i}", c) for k in range(copies) for i, b in enumerate(["ABC", "BC", "D"]) for c in b]
        return {(r.node, r.other): r.weight for r in _links(spark.createDataFrame(rows, "InvoiceNo string, StockCode string")).collect()}

    once = {("A", "B"): 1, ("A", "C"): 1, ("B", "C"): 2}
    for copies in (1, 5):
        want = {p: n * copies for (a, b), n in once.items() for p in ((a, b), (b, a))} | {(c, c): 0 for c in "ABC"}
        assert links(copies) == want
