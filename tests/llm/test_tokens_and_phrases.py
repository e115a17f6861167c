"""Token counts, periodic runs and phrases against plain Python versions. All texts are made up for the tests."""

import os
import re

import numpy as np
import pytest

from retailflow.llm import periodic_runs, phrases, token_counts


def prose(seed: int, n: int) -> str:
    parts = "an the ing of ther é tion, 's \n\n 12 ... don't   re".split(" ")
    return "".join(np.random.default_rng(seed).choice([*parts, " ", " "], n))


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


def test_chunks_count_like_whole_texts(spark, tokenizer_file):
    texts = [prose(i, 3000) for i in range(12)] + [None, "", " ", "a", "<|endoftext|>", "x" * 5000 + " y", " " * 4000 + "a", "ab<|endoftext|> 's  " * 300, "<|endoftext" * 200,
                                                    "'l" * 900 + "'ll" * 700, "日本語" * 900 + "😀" * 300, "a b" * 400, "same", "same"]
    docs = spark.createDataFrame([(i % 20 or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(3)
    own = token_counts.load_tokenizer(tokenizer_file)
    want = sorted((i % 20, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    for chunk, overlap in ((100, 30), (257, 64), (10_000, 256)):
        got = token_counts.count_tokens(docs, tokenizer_file, chunk, overlap)
        assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got.collect()) == want
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file).count() == 0


def test_words_are_encoded_apart_and_add_up(tokenizer_file):
    own = token_counts.load_tokenizer(tokenizer_file)
    count = lambda text: len(own.encode(text, add_special_tokens=False).ids)
    cut = token_counts.words_apart(own)
    assert cut("two words\nand a line ") == ["two", " words", "\nand", " a", " line", " "]
    parts = ["a", "Bc", "'s", "é", "12", "!", "\n", " ", " ", "\t", "\r", "\x85", "\xa0", "\x1c", "\u2003", "\u200b", "漢", "🙂", "<|endoftext|>", "\0"]
    draw = np.random.default_rng(5)
    for n in draw.integers(0, 12, 5000):
        text = "".join(draw.choice(parts, n))
        assert sum(map(count, cut(text))) == count(text), repr(text)


def test_only_byte_level_tokenizers_are_spliced():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def plain_runs(words):
    """All runs, by comparing words at every lag and dropping those with a smaller period."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            begin = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            part = words[begin:i]
            if len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.add((begin, i - begin, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_like_plain_search(spark):
    rng = np.random.default_rng(7)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "a\tb a\x0bb a b a b a b", "x" + " y" * 500, "\x1c \x1c \x1c \x1c \x1c \x1c"]
    for _ in range(300):
        words = []
        while len(words) < rng.integers(1, 150):
            period = rng.choice(list("abc"), rng.integers(1, 12)).tolist()
            words += (period * int(rng.integers(1, 8)))[:int(rng.integers(1, 60))]
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(2)
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(rows, "doc_id").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.collapse_runs(rows.limit(0), "doc_id").count() == 0


def plain_collocations(rows, min_count, top):
    counts, totals = {}, {}
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] = totals.get(lang or "und", 0) + len(words)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    key = (lang or "und", tuple(words[i:i + k]))
                    counts[key] = counts.get(key, 0) + 1
    out = []
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < min_count:
            continue
        if len(phrase) == 2 and any(100 * n >= 50 * a for (g, p), n in counts.items() if g == lang and len(p) == 3 and n >= min_count and phrase in (p[:2], p[1:])):
            continue
        cuts = [(10 ** 6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        out.append((lang, " ".join(phrase), a, counts[lang, phrase[:k]], counts[lang, phrase[k:]], totals[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = {}
    for r in out:
        ranks[r[0]] = ranks.get(r[0], 0) + 1
        if ranks[r[0]] <= top:
            yield (r[0], ranks[r[0]], *r[1:])


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_phrases_like_plain_counts(spark, sample):
    rng = np.random.default_rng(3)
    parts = "river Stone garden é 😀 new york city is big of the the . , \n \t A\tB \x1c x".split(" ")
    rows = [(["en", "de", None, "und"][i % 4], " ".join(rng.choice(parts, rng.integers(1, 60)))) for i in range(150)] + [("en", None), ("en", ""), ("fr", "only once"), ("fr", None)]
    rows += [("en", "New York City is big, new york"), ("en", "New York City is big, new york")] * 6
    docs = spark.createDataFrame([(i, t, g, 1) for i, (g, t) in enumerate(rows)], "doc_id long, text string, lang string, n int").repartition(3)
    got = phrases.collocations(docs, 5, 40, sample).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_collocations(rows, 5, 40))
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrase_scores_are_exact(spark):
    n = 3 * 10 ** 12 + 1
    counts = [("en", 1, "a", n + 5), ("en", 1, "b", n + 1), ("en", 2, "a b", n)]
    row = phrases.scored_phrases(spark.createDataFrame(counts, "lang string, words int, phrase string, n long")).first()
    assert (row.a, row.l, row.r, row.score) == (n, n + 5, n + 1, 10 ** 6 * n * n // ((n + 5) * (n + 1)))
