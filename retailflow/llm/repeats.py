"""Remove passages that repeat across documents, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases that overlap so far that each
string of `length` bytes lies whole in one phrase, and equal strings lie in
phrases with the same trigger. The dictionary of different phrases is then
small for repetitive text: a phrase that an earlier document holds is repeated
as a whole, and only where different phrases share a trigger are their
strings put in order and compared.

Texts stay in numbered parts; between the steps travel packed arrays of hashes
and positions. Parts and buckets grow in number with the text, not in size,
unless a passage such as a footer stands in a large share of all documents. A
sample finds the buckets that would overflow. The strings of their phrases are
rows of their own, whose smallest document Spark finds with its own aggregation.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import saved, small_batches, table

LENGTH = 50
#: Bytes that a trigger's rolling hash covers.
TRIGGER = 16
#: Text bytes per part and per bucket of triggers.
PART_BYTES = 16_000_000
#: A bucket overflows from this many times the average on; the sample that tells has this many bytes of text.
HOT = 4
SAMPLE_BYTES = 32_000_000
#: Phrases that a bucket must have in the sample, as small numbers say little.
_HOT_LEAST = 1000
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 17
_SHORT = np.uint64((1 << 40) - 1)  # hashes travel as five bytes; their bucket tells them apart further
_MOVED = "bucket long, docs binary, counts binary, triggers binary, phrases binary"
_FLAGS = "part long, docs binary, phrases binary, whole binary"
_PIECES = "bucket long, docs binary, begins binary, ends binary, data binary"
_SPANS = "part long, docs binary, begins binary, ends binary"


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    """Powers of the hash's base, and of its inverse, modulo 2**64."""
    out = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64).repeat(2 * _CHUNK, axis=1)
    out[:, 0] = 1
    return np.multiply.accumulate(out, axis=1)


def rolling_hashes(data: bytes, n: int) -> np.ndarray:
    """A 64-bit hash of each string of `n` (up to 2**17) bytes in `data`."""
    letters, (power, inverse), out = np.frombuffer(data, dtype=np.uint8), _powers(), []
    for at in range(0, len(letters) - n + 1, _CHUNK):
        part = letters[at:at + _CHUNK + n - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        h = (sums[n:] - sums[:-n]) * inverse[:len(sums) - n]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out.append(h ^ (h >> np.uint64(29)))
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def parse_phrases(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigger hash, phrase hash, begin and end of every phrase of a text.

    The trigger of a string is the smallest rolling hash in it, the first of
    equal ones; a phrase joins all neighbouring strings with one trigger.
    """
    hashes = rolling_hashes(data, TRIGGER)
    strings = len(data) - length + 1
    if strings < 1:
        none = np.empty(0, dtype=np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    firsts, width = [], length - TRIGGER + 1
    low = np.uint64(_CHUNK * 2 - 1)
    for at in range(0, strings, _CHUNK):
        least = hashes[at:at + _CHUNK + width - 1]
        least = (least & ~low) | np.arange(len(least), dtype=np.uint64)
        span = 1
        while span < width:
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        firsts.append((least & low).astype(np.int64)[:strings - at] + at)
    first = np.concatenate(firsts)
    cuts = np.flatnonzero(np.diff(first)) + 1
    begins, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [strings])) + length - 1
    # A phrase is known by its first and last string and its length, which overlap in the trigger's string or meet.
    strings_at = rolling_hashes(data, length)
    phrases = strings_at[begins] * np.uint64(0xC2B2AE3D27D4EB4F) + strings_at[ends - length] + (ends - begins).astype(np.uint64)
    return hashes[first[begins]], phrases ^ (phrases >> np.uint64(31)), begins, ends


def _short(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    out[:, :5] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 5)
    return out.reshape(-1).view("<u8")


def _column(rows: pd.DataFrame, name: str, kind: str = "<i8") -> np.ndarray:
    data = b"".join(rows[name])
    return _long(data) if kind == "short" else np.frombuffer(data, dtype=kind)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    return np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)])) if len(keys) else np.zeros(1, dtype=np.int64)


def _grouped(keys: np.ndarray):
    """Each distinct key with the places of its rows."""
    order = np.argsort(keys, kind="stable")
    edges = _runs(keys[order])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(keys[order[a]]), order[a:b]


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _bucket(triggers: np.ndarray, buckets: int) -> np.ndarray:
    return ((triggers >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)


def hot_buckets(docs: DataFrame, size: int, buckets: int, length: int = LENGTH) -> np.ndarray:
    """Which buckets hold far more phrases than others, judged by a sample of `docs` with `size` bytes of text."""

    def count(batches):
        for batch in batches:
            found = [_bucket(parse_phrases(_encoded(t), length)[0], buckets) for t in batch["text"]]
            bucket, n = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *found]), return_counts=True)
            yield pd.DataFrame({"bucket": bucket, "n": n})

    counts = (small_batches(docs).sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1).select("text").mapInPandas(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = saved(counts, "bucket-sizes")
    least = max(_HOT_LEAST, HOT * (counts.agg(F.sum("n")).first()[0] or 0) / buckets)
    hot = np.zeros(buckets, dtype=bool)
    hot[[r.bucket for r in counts.filter(F.col("n") >= least).select("bucket").collect()]] = True  # one in HOT buckets at most
    return hot


def _hot_strings(batches, hot: np.ndarray, length: int):
    """Every string of the phrases in hot buckets, as a row."""
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            data = _encoded(text)
            triggers, _, begins, ends = parse_phrases(data, length)
            on = hot[_bucket(triggers, len(hot))]
            if on.any():
                at = np.concatenate([np.arange(b, e - length + 1) for b, e in zip(begins[on], ends[on], strict=True)])
                yield pd.DataFrame({"string": rolling_hashes(data, length)[at].view(np.int64), "doc_id": doc, "at": at})


def _packed_spans(batches, parts: int, length: int):
    for batch in batches:
        docs, at = batch["doc_id"].to_numpy(np.int64), batch["at"].to_numpy(np.int64)
        rows = [(part, docs[i].tobytes(), at[i].tobytes(), (at[i] + length).tobytes()) for part, i in _grouped(docs % parts)]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _SPANS.split(", ")])


def _send_phrases(batches, hot: np.ndarray, length: int):
    for batch in batches:
        found = [parse_phrases(_encoded(t), length)[:2] for t in batch["text"]]
        sizes = [len(t) for t, _ in found]
        if not sum(sizes):
            continue
        triggers, phrases = (np.concatenate(x) for x in zip(*found, strict=True))
        docs, rows = np.repeat(batch["doc_id"].to_numpy(np.int64), sizes), []
        for bucket, at in _grouped(_bucket(triggers, len(hot))):
            if hot[bucket]:
                continue
            edges = _runs(docs[at])
            rows.append((bucket, docs[at][edges[:-1]].tobytes(), np.diff(edges).astype("<u4").tobytes(), _short(triggers[at]), _short(phrases[at])))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _MOVED.split(", ")])


def _flag_phrases(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Phrases that an earlier document holds (whole), and those to compare: the first copies of phrases that share a trigger."""
    docs = np.repeat(_column(rows, "docs"), _column(rows, "counts", "<u4"))
    triggers, phrases = _column(rows, "triggers", "short"), _column(rows, "phrases", "short")
    order = np.lexsort((docs, phrases, triggers))
    docs, triggers, phrases = docs[order], triggers[order], phrases[order]
    new_trigger = np.diff(triggers, prepend=~triggers[:1]) != 0
    new_phrase = new_trigger | (np.diff(phrases, prepend=~phrases[:1]) != 0)
    whole = docs[np.flatnonzero(new_phrase)][np.cumsum(new_phrase) - 1] < docs
    starts, group = np.flatnonzero(new_trigger), np.cumsum(new_trigger) - 1
    earliest = np.minimum.reduceat(docs, starts)[group]
    shared = np.logical_or.reduceat((earliest < docs) & ~whole, starts)[group]
    kept = np.flatnonzero(whole | shared)
    docs, phrases, whole = docs[kept], phrases[kept], whole[kept]
    out = [(part, docs[at].tobytes(), _short(phrases[at]), whole[at].tobytes()) for part, at in _grouped(docs % parts)]
    return pd.DataFrame(out, columns=[c.split()[0] for c in _FLAGS.split(", ")])


def _send_pieces(texts: pd.DataFrame, flags: pd.DataFrame, buckets: int, length: int) -> pd.DataFrame:
    """Of the texts of a part: spans of wholly repeated phrases (in negative buckets), and the phrases to compare."""
    columns = [c.split()[0] for c in _PIECES.split(", ")]
    if not len(texts) or not len(flags):
        return pd.DataFrame(columns=columns)
    docs, phrases, whole = _column(flags, "docs"), _column(flags, "phrases", "short"), _column(flags, "whole", "?")
    by_doc = {doc: at for doc, at in _grouped(docs)}
    spans, pieces, data = [], [], []
    for doc, text in zip(texts["doc_id"], texts["text"], strict=True):
        if (at := by_doc.get(doc)) is None:
            continue
        encoded = _encoded(text)
        triggers, own, begins, ends = parse_phrases(encoded, length)
        own &= _SHORT
        repeated = np.isin(own, phrases[at][whole[at]])
        spans.append(np.stack((np.full(repeated.sum(), doc), begins[repeated], ends[repeated])))
        compared = np.isin(own, phrases[at][~whole[at]]) & ~repeated
        pieces.append(np.stack((np.full(compared.sum(), doc), begins[compared], ends[compared], _bucket(triggers[compared], buckets))))
        data += [encoded[b:e] for b, e in zip(begins[compared], ends[compared], strict=True)]
    out = []
    if spans and (found := np.concatenate(spans, axis=1)).size:
        out.append((-1 - int(texts["part"].iat[0]), *(x.tobytes() for x in found), b""))
    if pieces and (found := np.concatenate(pieces, axis=1)).size:
        out += [(bucket, *(x[at].tobytes() for x in found[:3]), b"".join([data[i] for i in at])) for bucket, at in _grouped(found[3])]
    return pd.DataFrame(out, columns=columns)


def _compare_pieces(rows: pd.DataFrame, parts: int, length: int) -> pd.DataFrame:
    """Spans of the strings that an earlier document's phrase holds too; spans found before pass through."""
    docs, begins, ends = (_column(rows, c) for c in ("docs", "begins", "ends"))
    if rows["bucket"].iat[0] >= 0:
        sizes = ends - begins
        at = np.concatenate(([0], np.cumsum(sizes)))
        piece = np.repeat(np.arange(len(sizes)), sizes - length + 1)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
        strings, owner = rolling_hashes(b"".join(rows["data"]), length)[at[piece] + offset], docs[piece]
        order = np.lexsort((owner, strings))
        new = np.diff(strings[order], prepend=~strings[order[:1]]) != 0
        repeated = np.zeros(len(piece), dtype=bool)
        repeated[order] = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1] < owner[order]
        edge = np.diff(piece, prepend=-1) != 0
        first = repeated & (edge | ~np.concatenate(([False], repeated[:-1])))
        last = repeated & (np.concatenate((edge[1:], [True])) | ~np.concatenate((repeated[1:], [False])))
        docs = docs[piece[first]]
        begins, ends = (begins[piece] + offset)[first], (begins[piece] + offset)[last] + length
    out = [(part, docs[i].tobytes(), begins[i].tobytes(), ends[i].tobytes()) for part, i in _grouped(docs % parts)]
    return pd.DataFrame(out, columns=[c.split()[0] for c in _SPANS.split(", ")])


def merge_spans(begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by the given spans; spans that touch are one."""
    if not len(begins):
        return []
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    cut = np.flatnonzero(begins[1:] > reach[:-1])
    return list(zip(begins[np.concatenate(([0], cut + 1))].tolist(), reach[np.concatenate((cut, [len(reach) - 1]))].tolist(), strict=True))


def _cut_texts(texts: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    docs, begins, ends = (_column(spans, c) for c in ("docs", "begins", "ends"))
    by_doc = {doc: at for doc, at in _grouped(docs)} if len(docs) else {}
    rows = []
    for doc, text in zip(texts["doc_id"], texts["text"], strict=True):
        data, at = _encoded(text), by_doc.get(doc, ())
        runs = merge_spans(begins[at], ends[at]) if len(at) else []
        edges = [0, *(x for run in runs for x in run), len(data)]
        rows.append((doc, len(data), [{"start": a, "end": b} for a, b in runs], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, removed (spans of bytes) and kept (the other bytes) for every row of `docs` (doc_id: long, text).

    Removed is each byte covered by a string of `length` bytes that also
    starts in a document with a smaller doc_id. Null text is empty. Rows
    without a doc_id keep all their text and repeat nothing; rows that share
    one don't repeat each other.
    """
    if length < TRIGGER:
        raise ValueError(f"strings must have at least {TRIGGER} bytes")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES) | 1  # odd, so that evenly spaced ids spread
    result = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    known = docs.filter(F.col("doc_id").isNotNull()).select(F.pmod("doc_id", F.lit(parts).cast("long")).alias("part"), "doc_id", "text")
    hot = hot_buckets(known, size, parts, length)
    moved = small_batches(known).select("doc_id", "text").mapInPandas(lambda b: _send_phrases(b, hot, length), _MOVED)
    flags = saved(moved.groupBy("bucket").applyInPandas(lambda r: _flag_phrases(r, parts), _FLAGS), "repeated-phrases")
    pieces = known.groupBy("part").cogroup(flags.groupBy("part")).applyInPandas(lambda t, f: _send_pieces(t, f, parts, length), _PIECES)
    spans = pieces.groupBy("bucket").applyInPandas(lambda r: _compare_pieces(r, parts, length), _SPANS)
    if hot.any():
        strings = saved(known.select("doc_id", "text").mapInPandas(lambda b: _hot_strings(b, hot, length), "string long, doc_id long, at long"), "hot-strings")
        first = strings.groupBy("string").agg(F.min("doc_id").alias("first"))
        repeated = strings.join(first, "string").filter(F.col("first") < F.col("doc_id"))
        spans = spans.unionAll(repeated.select("doc_id", "at").mapInPandas(lambda b: _packed_spans(b, parts, length), _SPANS))
    cut = known.groupBy("part").cogroup(spans.groupBy("part")).applyInPandas(_cut_texts, result)
    whole = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    unknown = docs.filter(F.col("doc_id").isNull()).select(
        F.col("doc_id").cast("long"), F.octet_length(whole).cast("long"), F.array().cast("array<struct<start:bigint,end:bigint>>"), whole)
    return cut.union(unknown)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings of earlier ones."""
    rows = remove_repeats(table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
