"""Mine phrases of words that occur together more often than their parts suggest.

Phrases are mined as Toivonen does it: a sample proposes the frequent words and
pairs; a full pass counts every phrase whose parts were all proposed, which
takes in the negative border, the phrases just outside the proposal. Where one
of these turns out frequent, the proposal was too small: it is added, and
another full pass counts the phrases that this admits, until nothing is added.

Tasks know the proposal as a bitmap of hashes with a fixed size. Two phrases
with one hash only make a pass count more than it must, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailflow.llm.tables import saved, small_batches, table

MIN_COUNT = 10
TOP = 2000
SAMPLE = 0.1
UNDETERMINED = "und"
BITMAP_BITS = 25
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z, turns separators of pieces into full stops and tabs into blanks.
_READ = bytes(ord(".") if c in _SEPARATORS else ord(" ") if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Text bytes whose phrases are counted at a time.
_PART_BYTES = 8_000_000
_SLICE = 1 << 20
_COUNTS = "lang string, phrase string, n long"


class Numbers(dict):
    """Numbers of words in the order of their first use. 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = crc32(lang.encode("utf-8", "surrogatepass"))
    return np.fromiter((crc32(w, seed) for w in words), dtype=np.uint64, count=len(words))


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + second


def _slots(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(64 - BITMAP_BITS)


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _slots(hashes)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _numbered(text: bytes, numbers: Numbers) -> Iterator[np.ndarray]:
    """Numbers of the words of a prepared text, some at a time."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _SLICE)
        end = len(text) if end < 0 else end
        words = text[at:end].replace(b".", b" . ").split()
        yield np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words))
        at = end


def _tally(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(codes, return_counts=True)


def _phrase_rows(lang: str, text: bytes, proposed: np.ndarray | None, counted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of one part of a language's text that `proposed` admits and `counted` did not yet, with their counts.

    Without `proposed`, all words and pairs. Words come with the first pass only, and so does their total, as the empty phrase.
    """
    numbers = Numbers()
    seq = np.concatenate([np.zeros(1, dtype=np.int32), *_numbered(text.translate(_READ), numbers)])
    words, size = list(numbers), len(numbers)
    spelled, hashes = pa.array([w.decode("utf-8", "replace") for w in words]), _word_hashes(lang, words)

    def rows(count: np.ndarray, *parts: np.ndarray) -> pa.RecordBatch:
        texts = [spelled.take(pa.array(p)) for p in parts]
        phrase = texts[0] if len(texts) == 1 else pc.binary_join_element_wise(*texts, " ")
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(count)), phrase, pa.array(count)], names=["lang", "phrase", "n"])

    inside = seq > 0
    if counted is None:
        found, n = _tally(seq[inside])
        yield rows(n, found)
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), pa.array([int(n.sum())])], names=["lang", "phrase", "n"])
    pair = inside[:-1] & inside[1:]
    admitted = pair
    if proposed is not None:
        known = _has(proposed, hashes)[seq]
        admitted = pair & known[:-1] & known[1:]
    if counted is not None:
        known = _has(counted, hashes)[seq]
        admitted = admitted & ~(known[:-1] & known[1:])
    found, n = _tally(seq[:-1][admitted].astype(np.int64) * size + seq[1:][admitted])
    yield rows(n, found // size, found % size)
    if proposed is None:
        return
    pairs = _pair_hashes(hashes[seq[:-1]], hashes[seq[1:]])
    known = _has(proposed, pairs) & pair
    admitted = known[:-1] & known[1:]
    if counted is not None:
        known = _has(counted, pairs)
        admitted &= ~(known[:-1] & known[1:])
    at = np.flatnonzero(admitted)
    del pairs, known, admitted
    first, code = np.unique(seq[at].astype(np.int64) * size + seq[at + 1], return_inverse=True)
    found, n = _tally(code * size + seq[at + 2])
    yield rows(n, first[found // size] // size, first[found // size] % size, found % size)


def count_phrases(docs: DataFrame, proposed: np.ndarray | None, counted: np.ndarray | None = None) -> DataFrame:
    """lang, words, phrase and n: exact counts of the phrases of `docs` (lang, text) that `proposed` admits and `counted` does not."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list[bytes]] = {}
            sizes: dict[str, int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                parts.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= _PART_BYTES:
                    yield from _phrase_rows(lang, b"\n".join(parts.pop(lang)), proposed, counted)
                    sizes[lang] = 0
            for lang, texts in parts.items():
                yield from _phrase_rows(lang, b"\n".join(texts), proposed, counted)

    counts = small_batches(docs).select("lang", "text").mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    blanks = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit("")))
    return counts.select("lang", F.when(F.col("phrase") == "", 0).otherwise(blanks + 1).alias("words"), "phrase", "n")


def phrase_bitmap(phrases: DataFrame) -> np.ndarray:
    """The hashes of words and pairs of `phrases` (lang, words, phrase), as bits. Its size is fixed, whatever the number of phrases."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True):
                own = _word_hashes(lang, phrase.encode().split(b" "))
                hashes.append(own if len(own) == 1 else _pair_hashes(own[:1], own[1:]))
            at = np.unique(_slots(np.concatenate(hashes))).astype(np.int64) if hashes else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at // 64), pa.array(np.left_shift(np.int64(1), at % 64))], names=["word", "bits"])

    words = (phrases.filter("words IN (1, 2)").select("lang", "phrase").mapInArrow(place, "word long, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(1 << (BITMAP_BITS - 6), dtype="<i8")
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> DataFrame:
    """lang, words, phrase and n of every phrase of 1 to 3 words with `min_count` occurrences or more in its language.

    The empty phrase with 0 words carries each language's number of words.
    `sample` is the share of documents that propose phrases; it changes the time taken, not the result.
    """
    proposal = count_phrases(docs.sample(sample, seed=1), None).filter(F.col("n") >= max(2, round(sample * min_count)))
    counted, proposed, found = None, phrase_bitmap(proposal), None
    while True:
        new = saved(count_phrases(docs, proposed, counted).filter((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase-counts")
        found = new if found is None else found.unionAll(new)
        wider = proposed | phrase_bitmap(new)
        if (wider == proposed).all():
            return found
        counted, proposed = proposed, wider


def scored_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of the phrases of 2 or 3 words in `counts`, which must hold their parts too.

    Of a phrase's cuts into a first part and the rest, the one with the lowest
    floor(1000000 a a / (l r)) counts, the first of equal ones. a, l and r count
    the phrase and its parts. Arithmetic is exact up to 10^16 occurrences.
    """
    words = F.split("phrase", " ")
    cuts = counts.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("w", 1, F.col("cut")), " ").alias("first"),
                       F.array_join(F.slice("w", F.col("cut") + 1, F.size("w") - F.col("cut")), " ").alias("rest"))
    part = lambda name, n: counts.filter("words IN (1, 2)").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = [f"CAST({c} AS DECIMAL(16,0))" for c in "alr"]
    cuts = cuts.withColumn("score", F.expr(f"({wide[0]} * {wide[0]} * 1000000BD) DIV ({wide[1]} * {wide[2]})"))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "best.a", "best.l", "best.r", "best.score")


def mostly_longer(counts: DataFrame, share: int = 50) -> DataFrame:
    """lang and phrase of the pairs of words that lie inside a phrase of three with at least `share` percent of their occurrences."""
    words = F.split("phrase", " ")
    inside = F.array(F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " "))
    longer = counts.filter("words = 3").select("lang", F.explode(inside).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    return counts.filter("words = 2").join(longer, ["lang", "phrase"]).filter(F.col("longer") * 100 >= F.col("n") * share).select("lang", "phrase")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, sample: float = SAMPLE) -> DataFrame:
    """Each language's `top` phrases of 2 or 3 words by score, then count, then text: lang, rank, phrase, a, l, r, n and score.

    `docs` has lang (null counts as `und`) and text (null: empty); other
    columns are ignored. Repeated rows count as often. A language without a
    phrase that occurs `min_count` times has no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = frequent_phrases(docs, min_count, sample)
    found = scored_phrases(counts).join(mostly_longer(counts), ["lang", "phrase"], "left_anti")
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    salt = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    some = Window.partitionBy("lang", "_salt").orderBy(*order)  # so that no task ranks a whole language
    found = found.withColumn("_salt", salt).withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", F.col("n").alias("n"))
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(table(spark, sf_dir, "documents"))
