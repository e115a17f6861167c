"""Join documents with similar n-gram sets, by MinHash banding.

Documents with equal sets of word n-grams form a class, which one of them
represents. Representatives whose MinHash signatures agree in a band may be
similar; their whole n-gram sets decide. Similar pairs are counted and
connected where they are verified, so no pair ever becomes a row.

Where to verify: a small family of candidates is compared in one task. A larger
one is split into circles around some of its members, so that texts with a common
band share one. A text is sent once for each of its bands at most, however long
the family's chain is.
A circle can only be large if its members all resemble one text; it is compared
in pairs of blocks, and then nearly every comparison is a link that counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.components import connected_components
from retailflow.llm.tables import saved, small_batches, table

WORDS = 5
SIMILARITY = 0.8
#: Representatives that one task compares with each other.
BLOCK = 1000
#: Steps from the head of a band to the centre of its circle. Where all texts of a family resemble
#: each other, a few lead to one centre for all; along a chain they only widen the circles a little.
_STEPS = 3
_BASE = 0x9E3779B97F4A7C15


def choose_bands(similarity: float = SIMILARITY, recall: float = 0.999, most_hashes: int = 320) -> tuple[int, int]:
    """Bands and rows: the most selective rows with which pairs at `similarity` share a band with probability `recall`."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - similarity ** rows)) if similarity < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    out = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64).repeat(size, axis=1)
    out[:, 0] = 1
    return tuple(np.multiply.accumulate(out, axis=1))


def ngram_hashes(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of words; a shorter text is one n-gram, one without words has none."""
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").split())
    if not data:
        return np.empty(0, dtype=np.uint64)
    letters = np.frombuffer(data, dtype=np.uint8)
    power, inverse = _powers(1 << (len(data) + 1).bit_length())
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * power[:len(data)])))
    gaps = np.flatnonzero(letters == 32)
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(data)]))
    if len(starts) > n:
        starts, ends = starts[:-n + 1] if n > 1 else starts, ends[n - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    h = (sums[ends] - sums[starts]) * inverse[starts]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(h ^ (h >> np.uint64(32)))


@lru_cache(maxsize=4)
def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.random.default_rng(5).integers(0, 1 << 32, size=(2, count, 1), dtype=np.uint32)
    return numbers[0] | np.uint32(1), numbers[1]


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band of the MinHash signature of an n-gram set."""
    factor, shift = _hash_family(bands * rows)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    signature = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        mixed = low[at:at + 2048] * factor
        mixed ^= shift
        np.minimum(signature, mixed.min(axis=1), out=signature)
    out = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    for column in signature.reshape(bands, rows).T:
        out = (out ^ column) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, ngrams (a digest of the whole set) and band hashes of every row of `docs`."""

    @F.pandas_udf("ngrams binary, bands array<long>")
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [ngram_hashes(t) for t in batch]
            yield pd.DataFrame({"ngrams": [blake2b(g.tobytes(), digest_size=16).digest() for g in found],
                                "bands": [band_hashes(g, bands, rows) if len(g) else [] for g in found]})

    return small_batches(docs).select("doc_id", sign("text").alias("s")).select("doc_id", "s.ngrams", "s.bands")


def similar_pairs(texts: list[str], similarity: float, block: np.ndarray | None = None) -> np.ndarray:
    """Which texts have n-gram sets with a Jaccard similarity of at least `similarity`, as a matrix.

    With `block`, only texts of different blocks are compared.
    """
    sets = [ngram_hashes(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    _, grams, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams, kind="stable")
    order = order[counts[grams[order]] > 1]  # others are in no intersection
    column = np.cumsum(np.diff(grams[order], prepend=-1) > 0) - 1
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (at, at + 4096))
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[order[low:high]], column[low:high] - at] = 1
        common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked & (block[:, None] != block) if block is not None else linked


def _met_before(circles: list[np.ndarray], circle: int) -> np.ndarray:
    """Which members share a circle with a smaller number than `circle`, as a matrix. Their links count there."""
    sizes = [int((c < circle).sum()) for c in circles]
    _, column = np.unique(np.concatenate([c[c < circle] for c in circles]), return_inverse=True)
    member = np.zeros((len(circles), int(column.max(initial=-1)) + 1), dtype=np.float32)
    member[np.repeat(np.arange(len(circles)), sizes), column] = 1
    return member @ member.T > 0


def _verified(members: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of each member, and the smallest member that links lead to."""
    members = members.sort_values("node", ignore_index=True)
    block = members.block.to_numpy()
    linked = similar_pairs(members.text.tolist(), similarity, block if (members["from"] != members["to"]).iat[0] else None)
    linked &= ~_met_before(members.circles.tolist(), members.circle.iat[0])
    head = np.arange(len(members))
    while True:
        least = np.minimum(head, np.where(linked, head, len(members)).min(axis=1))
        if (least == head).all():
            break
        head = least
    return pd.DataFrame({"node": members.node, "links": linked.sum(axis=1), "head": members.node.to_numpy()[head]})


def candidate_circles(banded: DataFrame) -> DataFrame:
    """node, circle, circles, blocks and block: where each node of `banded` (node, band) is to be compared.

    Two nodes with a common band share a circle. `circles` lists all those of a
    node, and `blocks` is the number of blocks in which a circle is compared.
    """
    heads = banded.groupBy("band").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    near = saved(banded.join(heads, "band").select("node", "head").distinct(), "near-heads")
    families = saved(connected_components(near.select(F.col("node").alias("a"), F.col("head").alias("b"))), "candidates")
    small = families.groupBy("component").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") <= BLOCK).select("component")
    alone = families.join(small, "component").select("node", F.col("component").alias("circle"), F.array("component").alias("circles"))
    rest = saved(near.join(families.join(small, "component", "left_anti"), "node").select("node", "head"), "large-families")
    tops = rest.select("head", F.col("head").alias("top")).distinct()
    for _ in range(_STEPS):
        tops = rest.join(tops, "head").groupBy(F.col("node").alias("head")).agg(F.min("top").alias("top"))
    own = rest.join(tops, "head").groupBy("node").agg(F.collect_set("top").alias("circles"))  # one per band at most
    placed = saved(alone.unionByName(own.select("node", F.explode("circles").alias("circle"), "circles")), "circles")
    sizes = placed.groupBy("circle").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    return saved(placed.join(sizes, "circle").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "placed-texts")


def ngram_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = 0.999) -> DataFrame:
    """doc_id, class_id and n_links for every row of `docs` (doc_id: long, text).

    Documents joined by links of `similarity` or more share a class, named by
    its smallest doc_id. `n_links` counts the different n-gram sets similar to
    a document's own; copies (equal sets) are members of the class but no links.
    Texts without words, null included, are copies of each other.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = saved(signatures(docs.select("doc_id", "text"), bands, rows), "signatures")
    sets = saved(signed.groupBy("ngrams").agg(F.coalesce(F.min("doc_id"), F.xxhash64("ngrams")).alias("node"), F.any_value("bands").alias("bands")), "ngram-sets")
    banded = sets.select("node", F.explode("bands").alias("band"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    places = candidate_circles(banded).hint("merge")  # as large as the corpus has near copies, so never broadcast
    members = (docs.select(F.col("doc_id").alias("node"), "text").join(places, "node")
               .select("node", "text", "circle", "circles", "block", other)
               .select("node", "text", "circle", "circles", "block", F.least("block", "other").alias("from"), F.greatest("block", "other").alias("to")))
    verified = saved(members.groupBy("circle", "from", "to").applyInPandas(lambda m: _verified(m, similarity), "node long, links long, head long"), "links")
    classes = connected_components(verified.select(F.col("node").alias("a"), F.col("head").alias("b"))).withColumnRenamed("component", "class_id")
    found = saved(verified.groupBy("node").agg(F.sum("links").alias("n_links")).join(classes, "node"), "classes")
    named = sets.select("ngrams", "node").join(found, "node", "left").select("ngrams", F.coalesce("class_id", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return signed.select("doc_id", "ngrams").join(named, "ngrams").select("doc_id", "class_id", "n_links")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document: five-word n-grams, similarity 0.8."""
    return ngram_classes(table(spark, sf_dir, "documents"))
