"""Corpus operators against plain Python versions, on small tables with odd rows.

All texts, numbers and addresses are made up for the tests.
"""

import os
import re
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailflow.llm import fingerprints, language, mixing, ngram_join, packing, personal_data, quality, repeats, url_filter
from retailflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone garden window market letter summer bridge candle forest winter silver copper marble orange yellow".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 300)
    texts = [long, long, long.replace("river", "lake", 2), prose(2, 120) + "\n" + long[:400], None, "", " \n ", "short text", "short text",
             prose(3, 4000), "é 😀 " + prose(4, 60), long + " and more", "x" * 3000]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_mix_meets_every_target(spark, docs):
    sizes = mixing.document_sizes(docs)
    rows = mixing.mix_sizes(sizes, mixing.cycled_weights(sizes)).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(target)
        assert target <= 3 * own[0].source_size and all(r.taken <= 3 * r["size"] for r in own)


def test_mix_shares_what_is_over_the_cap(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 5)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 10.0), ("b", 1.0), ("c", 3.0)], "source string, weight double")
    got = {r.source: r.target for r in mixing.source_targets(totals, weights).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(185 / 4), "c": pytest.approx(185 * 3 / 4), None: 0.0}


def test_mixed_documents_hold_what_is_taken(spark, docs, empty):
    weights = mixing.cycled_weights(docs)
    sizes = mixing.document_sizes(docs)
    taken = {r.doc_id: r.taken for r in mixing.mix_sizes(sizes, weights).collect() if r.taken}
    found = {}
    for r in mixing.mix_documents(docs, weights).collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + len(r.text.encode().split())
        assert r.n_chars == len(r.text)
    assert found == taken
    assert mixing.mix_documents(empty, weights).count() == 0


def brute_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m.group())
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.group().split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in rules for m in re.finditer(p, text) if ok(m))


def test_personal_data_by_pattern(spark):
    texts = ["a@b.co+x@y.zz a@@b.c x@y@z.q.r.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004", "4111 1111 1111 1111 4111-1111-1111-1112 12 3 4",
             "+1 (5) 55-55 555.+44 20 7946 0958.. +123456789012345678", "😀 a.b@c.d 😀 10.0.0.1", None, "", "a" * 20000 + "@b.c" + " 1" * 9000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in rows.select("doc_id", personal_data.span_text(personal_data.base_spans(F.col("text"))).alias("s")).collect()}
    assert got == {i: brute_spans(t or "") for i, t in enumerate(texts)}


def test_contexts_reveal_unseen_identifiers(spark):
    known = [(i, f"please call +1 555 01{i:02d} 77{i:02d} soon") for i in range(10)]
    rows = [*known, (10, "please call 020-7946-0958 soon"), (11, "in the year 123456 nothing happened"), (12, None)]
    found = {r.doc_id: r for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.value) for s in found[10].added] == [(3, "020-7946-0958")]
    assert found[11].added == [] and found[12].base == [] and all(len(found[i].base) == 1 for i in range(10))
    masked = {r.doc_id: r.text for r in personal_data.mask_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[0] == masked[10] == "please call <PHONE> soon" and masked[11] == rows[11][1] and masked[12] is None


def test_contexts_reveal_grouped_numbers_and_odd_emails(spark):
    known = [f"please call +1 555 01{i:02d} 77{i:02d} soon, or mail user{i}@example.org today" for i in range(90)]
    calls = ["020 7946 0958", "555 123 4567", "(030) 1234567", "030/123 45 67", "[030] 123-4567"]
    mails = ["anna@intranet", "anna at example dot com", "anna (at) intranet", "jürgen@müller.de"]
    texts = [*known, *[f"please call {c}. 12 came" for c in calls], *[f"or mail {m}, then" for m in mails], "or mail me at home", "please call 10.0.0.1 020 7946 0958"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in personal_data.mask_documents(rows).orderBy("doc_id").collect()]
    assert got[90:] == ["please call <PHONE>. 12 came"] * len(calls) + ["or mail <EMAIL>, then"] * len(mails) + ["or mail me at home", "please call <IP> <PHONE>"]


def test_found_identifiers_back_new_patterns(spark):
    number = lambda i: f"020 7946 {1000 + i}"
    seeds = [(3, f"+1 555 {1000 + i}", "dial ") for i in range(12)]
    # Each cue shares six numbers with the one before it; only the first has seeds.
    chain = [(personal_data.NUMBER_LIKE, number(6 * k + i), f"{cue} ") for k, cue in enumerate(["dial", "ring", "phone", "reach", "fax"]) for i in range(12)]
    other = [(personal_data.NUMBER_LIKE, f"2001 {1000 + i}", "year ") for i in range(10)] + [(personal_data.EMAIL_LIKE, "a@b", "dial ")]
    mentions = spark.createDataFrame(seeds + chain + other, "kind int, value string, before string")
    found = personal_data.discover_identifiers(mentions)[0].join(mentions.withColumn("hash", F.sha2("value", 256)).select("hash", F.col("value").alias("text")).distinct(), F.col("hash") == F.col("value"))
    assert {(r.text, r.kind) for r in found.collect()} == {(v, 3) for _, v, _ in chain}


def test_ordinary_numbers_stay(spark):
    # Made-up text: phones follow "order on", "call" and "ring"; dates, order numbers and prices stand in like places.
    phone = lambda i: f"+1 555 01{i:02d} 77{i:02d}"
    known = [f"order on {phone(i)} now" for i in range(12)] + [f"please call {phone(i + 20)} soon" for i in range(12)] + [f"or ring {phone(i + 40)} soon" for i in range(12)]
    hidden = [f"please call 020-7946-{1000 + i} soon" for i in range(6)] + [f"or ring 020 7946 {2000 + i} soon" for i in range(6)]
    ordinary = [t for i in range(12) for t in (
        f"sales on 2024-01-{10 + i} rose", f"in room 2024-01-{10 + i} again", f"met on {10 + i}.02.2024 there", f"order 4711-{2000 + i} on Monday", f"your order 88{i:02d}-{3000 + i} is here",
        f"it cost 1,{100 + i}.50 in all", f"paid ${1000 + i}.99 for it", f"or call 2019-20{20 + i} a bad time", f"invoice on 77{i:02d}1234 came")]
    texts = known + hidden + ordinary
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = [r.text for r in personal_data.mask_documents(rows).orderBy("doc_id").collect()]
    changed = [t for t, g in zip(texts, got, strict=True) if g != t]
    assert [g for g in got[:len(known) + len(hidden)] if "<PHONE>" not in g] == []
    assert changed == known + hidden


def test_fingerprints_are_homomorphic(spark):
    rows = spark.createDataFrame([("one line\ntwo lines", "two lines\none line", "two lines", "one line", None)], "a string, b string, c string, d string, e string")
    f = {c: fingerprints.fingerprint(F.col(c)) for c in "abcde"}
    got = rows.select((f["a"] == f["b"]).alias("order"), (fingerprints.inserted(f["c"], f["d"]) == f["a"]).alias("insert"),
                      (fingerprints.deleted(f["a"], f["d"]) == f["c"]).alias("delete"), (f["a"] == f["c"]).alias("other"),
                      fingerprints.likeness(f["a"], f["b"]).alias("same"), fingerprints.likeness(f["a"], f["e"]).alias("none")).first()
    assert (got.order, got["insert"], got.delete, got.other, got.same, got.none) == (True, True, True, False, 1.0, 0.0)


def test_likeness_follows_common_text(spark):
    lines = [prose(i, 8) for i in range(200)]
    rows = spark.createDataFrame([("\n".join(lines[:100]), "\n".join(lines[50:150]), "\n".join(lines[100:]))], "a string, b string, c string")
    f = {c: fingerprints.fingerprint(F.col(c)) for c in "abc"}
    half, none = rows.select(fingerprints.likeness(f["a"], f["b"]), fingerprints.likeness(f["a"], f["c"])).first()
    assert 0.25 < half < 0.75 and none < 0.25


def without_repeats(texts):
    """What remains of each text without the 50-byte strings of texts with smaller ids."""
    seen, want = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        covered = bytearray(len(data))
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        for i, s in enumerate(strings):
            if s in seen:
                covered[i:i + 50] = b"\1" * 50
        seen.update(strings)
        want[doc_id] = bytes(b for b, c in zip(data, covered, strict=True) if not c)
    return want


def test_footer_on_every_document(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 600)
    monkeypatch.setattr(repeats, "_HOT_LEAST", 100)
    footer = "\nAll rights reserved. This page was made up for a test of very frequent passages, and says nothing else.\n"
    texts = {i: prose(i, 20) + footer + prose(i + 500, 3) for i in range(300)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    parts = sum(map(len, texts.values())) // 600 | 1
    assert 0 < repeats.hot_buckets(rows, 1, parts).sum() <= parts / repeats.HOT
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(rows).collect()} == without_repeats(texts)


def test_repeats_match_brute_force(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 5000)
    want = without_repeats(texts_of(docs))
    rows = docs.unionByName(spark.createDataFrame([(None, texts_of(docs)[0], None, None, None)], SCHEMA))
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(rows).collect()}
    assert got.pop(None) == texts_of(docs)[0].encode()
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_phrases_cover_every_string():
    data = (prose(5, 200) + "a" * 400).encode()
    triggers, phrases, begins, ends = repeats.parse_phrases(data)
    assert begins[0] == 0 and ends[-1] == len(data) and (begins[1:] == ends[:-1] - 49).all()
    assert repeats.merge_spans(np.array([5, 0, 9]), np.array([8, 5, 12])) == [(0, 8), (9, 12)]


def ngrams(text):
    words = text.encode().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents_match_brute_force(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 2)
    base = prose(7, 200).split()
    more = [(100 + i, " ".join([*base[:i * 3], "changed", *base[i * 3 + 1:]]), None, None, None) for i in range(12)]
    rows = docs.unionByName(spark.createDataFrame(more, SCHEMA))
    sets = {}
    for doc_id, text in texts_of(rows).items():
        sets.setdefault(ngrams(text), []).append(doc_id)
    linked = {s: [t for t in sets if s != t and s | t and len(s & t) >= 0.8 * len(s | t)] for s in sets}
    want = {}
    for s in sets:
        group, todo = {s}, [s]
        while todo:
            new = [t for t in linked[todo.pop()] if t not in group]
            group.update(new)
            todo += new
        want |= {d: (min(min(sets[t]) for t in group), len(linked[s])) for d in sets[s]}
    assert {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.ngram_classes(rows).collect()} == want
    assert ngram_join.ngram_classes(empty).count() == 0


def test_texts_are_sent_in_proportion_to_a_chain(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 50)
    words = prose(11, 3000).split()
    words = [f"{w}{i}" for i, w in enumerate(words)]
    bands, rows = ngram_join.choose_bands()

    def sent(n):
        docs = spark.createDataFrame([(i * 7919 % 10007, " ".join(words[4 * i:4 * i + 100])) for i in range(n)], "doc_id long, text string")
        signed = ngram_join.signatures(docs, bands, rows)
        circles = ngram_join.candidate_circles(signed.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band")))
        return circles.agg(F.sum("blocks")).first()[0]

    assert sent(600) < 2.5 * sent(300)


def test_planted_near_copies_are_found(spark, monkeypatch):
    # Copies of made-up texts with a few words changed, as near as 0.8 to the first one.
    monkeypatch.setattr(ngram_join, "BLOCK", 20)
    rng, rows = np.random.default_rng(12), []
    for group in range(30):
        base = [f"{w}{rng.integers(1000)}" for w in prose(100 + group, 150).split()]
        rows.append((len(rows), group, " ".join(base)))
        for _ in range(10):
            copy = list(base)
            for i in rng.choice(150, 3, replace=False):
                copy[i] = "changed"
            rows.append((len(rows), group, " ".join(copy)))
    sets = {i: ngrams(t) for i, _, t in rows}
    near = {i: sum(len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) for j, h, _ in rows if g == h and sets[i] != sets[j]) for i, g, _ in rows}
    got = {r.doc_id: r for r in ngram_join.ngram_classes(spark.createDataFrame(rows, "doc_id long, g int, text string")).collect()}
    assert sum(got[i].n_links for i in near) >= 0.99 * sum(near.values()) > 500
    assert all(got[i].n_links <= near[i] for i in near)


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (8, 7), (3, 20), (20, 21), (5, 5), (None, 4)] + [(100 + i, 101 + i) for i in range(30)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 20: 1, 21: 1, 7: 7, 8: 7, 9: 7, 5: 5} | {100 + i: 100 for i in range(31)}


def test_quality_counts_match_brute_force():
    for text in [None, "", "a b\n\na b\n a b", prose(8, 400), prose(9, 20) + " " + prose(9, 20), "x " * 50, "# * é|<\n#\n#"]:
        words = (text or "").encode().split()
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert quality.text_counts(text) == (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def test_quality_cutoffs_bound_false_rejections(spark):
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-6)
    assert quality.upper_bound(5, 5, 0.05) == 1.0
    rows = [(i, prose(i, 60) + (" ###" * 40 if i % 50 == 49 else "")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 50 != 49)) for i, _ in rows], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.apply_quality_rules(docs, labels, risk=0.05).collect()}
    good = [k for i, k in kept.items() if i % 50 != 49]
    assert 1 - sum(good) / len(good) <= 0.05
    assert not any(k for i, k in kept.items() if i % 50 == 49)


def test_quality_cutoffs_need_few_labels(spark):
    # Made-up junk: symbols after every third word. Each stratum has 216 good labels.
    junk = lambda text: " ".join(w + "$$$" * (i % 3 == 0) for i, w in enumerate(text.split()))
    rows = [(i, junk(prose(i, n)) if i % 5 == 4 else prose(i, n)) for i, n in enumerate([60, 200] * 270)]
    labels = spark.createDataFrame([(i, int(i % 5 != 4)) for i, _ in rows], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in quality.apply_quality_rules(docs, labels).filter("kept").collect()} == {i for i, _ in rows if i % 5 != 4}


def test_quality_levels_bound_the_joint_risk():
    counts = lambda *rows: pd.DataFrame(rows, columns=["stratum", "level", "good"])
    assert quality.choose_levels(counts((0, quality.LEVELS, 210), (1, quality.LEVELS, 190))) == {0: quality.LEVELS - 1}
    assert quality.choose_levels(counts((2, 7, 1), (2, 9, 20), (2, quality.LEVELS, 979))) == {2: 8}


def test_packing_is_gapless_and_tight(spark, docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = docs.unionByName(spark.createDataFrame([(99, "a<|endoftext|> b  <|endoftext|><|endoftext", None, None, None)], SCHEMA))
    rows = packing.pack_documents(docs).collect()
    ids = {d: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], dtype="<u4") for d, t in texts_of(docs).items()}
    for doc_id, own in ids.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces])[:-1]) and sum(r.length for r in pieces) == len(own)
        assert all(r.length == 1024 for r in pieces[1:]) and all(r.ids_crc32 == crc32(own[r.start:r.start + r.length].tobytes()) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert packing.pack_documents(empty).count() == 0


def test_items_go_where_they_fit_best():
    for seed in range(20):
        items = sorted(map(int, np.random.default_rng(seed).integers(1, 31, 200)), reverse=True)
        want = []
        for a in items:
            best = min((s for s in want if sum(s) + a <= 30), key=lambda s: 30 - sum(s), default=None)
            if best is None:
                want.append(best := [])
            best.append(a)
        got = packing.best_fit(np.bincount(items, minlength=31))
        assert sum(p.times for p in got) == len(want)
        assert sorted(sum(p.lengths) for p in got for _ in range(p.times)) == sorted(map(sum, want))


def test_packing_plan_is_near_the_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 20000), minlength=1025)
    plan = packing.packing_plan(counts)
    placed = plan.assign(n=plan.last_rank - plan.first_rank + 1).groupby("length").n.sum()
    assert all(placed[i] == n for i, n in enumerate(counts) if n)
    used = (plan.first_sequence + plan.last_rank - plan.first_rank).max() + 1
    assert used <= 1.01 * (counts * np.arange(1025)).sum() / 1024 + 1


def test_words_are_tokenized_as_in_their_text():
    import tiktoken

    tokens = packing.TokenBytes(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    assert isinstance(tokens._encode.__self__, tiktoken.Encoding)
    for text in ["", " ", "a", " a", "a ", "a b\nc\td", "it's x\x1cy \x1c", "a  b", "a \n b", "é\u3000x", "\nq"]:
        assert tokens.encode(text) == np.array(tokens._encode(text), dtype="<u4").tobytes()


def test_urls_are_judged_by_rule_or_model(spark):
    urls = ["http://A.Example.NET/en/x?q#f", "https://b.net", "https://b.net/", "x://example.com/de/1", "https://notexample.com/de/", "nothing", None, "http://m.org/fr/?a",
            "http://best-casino-pills.example.org/en/1", "http://quiet.example.org/en/1"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("path", F.lit("clash"))
    got = {r.page_id: r for r in url_filter.filter_urls(rows, url_filter.labelled_urls(spark), url_filter.CRAWL_RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("b.net", "", None), ("b.net", "/", "net/"), ("example.com", "/de/1", "example.com/de/"),
        ("notexample.com", "/de/", None), ("", "", None), ("", "", None), ("m.org", "/fr/", "org/fr/")]
    assert (got[0].verdict, got[2].verdict, got[8].verdict, got[9].verdict) == ("allow", "block", "block", "allow")


def test_unknown_addresses_are_allowed(spark):
    ordinary = """https://github.com/apache/spark https://en.wikipedia.org/wiki/Spark https://www.bbc.co.uk/news https://www.nasa.gov/missions https://www.nytimes.com/
        https://www.un.org/en/about https://europa.eu/en https://www.youtube.com/watch https://www.harvard.edu/ https://openstreetmap.org/ https://www.cdc.gov/flu https://apple.com/mac
        https://www.reddit.com/r/python https://medium.com/@me/post http://maria-paints.example/gallery http://hill-farm.example/eggs""".split()
    # Made-up hosts that are not among the labelled ones.
    spam = "http://viagra-cheap.test/buy https://free-slots-casino.test/ http://loans-payday-cash.test/apply http://torrent-crack.test/keygen http://win-prize-now.test/claim".split()
    rows = spark.createDataFrame([(u,) for u in [*ordinary, *spam, None, "no address"]], "url string")
    got = {r.url: r.verdict for r in url_filter.filter_urls(rows, url_filter.labelled_urls(spark)).collect()}
    assert {u for u, v in got.items() if v == "block"} == set(spam)
    assert url_filter.filter_urls(rows.limit(0), url_filter.labelled_urls(spark).limit(0)).count() == 0


def test_languages_of_held_out_documents(spark):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train_language_model(data.filter(~language.held_out_fold()))
    rows = language.identify_languages(data.filter(language.held_out_fold()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()} == {("und", 0.0)}
