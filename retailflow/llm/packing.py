"""Pack documents into training sequences of a fixed number of tokens.

Documents are tokenized where they lie; only piece lengths are packed. As
there are no more different lengths than tokens in a sequence, the packing is
planned on the counts per length: first Martello and Toth's reduction fixes
sets of lengths that dominate every alternative, then best fit fills the rest.
Each planned set is used as often as the counts allow, so the plan has the same
small size for any corpus, and pieces take their places by rank within their length.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.tables import saved, small_batches, table

CAPACITY = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that the tokenizer reads as one token, and its id.
_SPECIAL, _SPECIAL_ID = "<|endoftext|>", 50256
_SPACE = "\t-\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000\u2000-\u200a"
_RUNS = re.compile(f"[{_SPACE}]{{2}}")


@lru_cache(maxsize=1)
def _encoding(path: str):
    """The vocabulary, read once per Python worker, which serves many tasks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class TokenBytes(dict):
    """Token ids of words, as little-endian 32-bit numbers, remembered for the first `size` different words.

    No token of the vocabulary spans the place between a word and a single
    white space after it, so words can be tokenized one by one. Each task has
    its own, so that workers keep no words once it is done.
    """

    def __init__(self, path: str, size: int = 200_000):
        super().__init__()
        self._encode = _encoding(path).encode_ordinary
        self._size = size

    def _ids(self, text: str) -> bytes:
        ids = array("I", self._encode(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word if word[:1] == "\n" else f" {word}")
        if len(self) < self._size:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _SPECIAL in text:
            return _SPECIAL_ID.to_bytes(4, "little").join(map(self.encode, text.split(_SPECIAL)))
        if _RUNS.search(text):
            return self._ids(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the token pieces of every row of `docs` (doc_id, text).

    An end-of-document token follows each text; null text is empty. Only texts
    of more than `capacity` tokens are cut: their first piece takes what full pieces leave over.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = TokenBytes(path), np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokens.encode(text or "") + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = stops[piece - 1] if piece else 0
                    rows.append((doc_id, piece, start, stop - start, crc32(ids[4 * start:4 * stop])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # As text, ids stay exact in pandas, also beside nulls.
    pieces = small_batches(docs).select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


@dataclass
class PackedSet:
    lengths: list[int]
    times: int


def dominating_sets(counts: np.ndarray) -> list[PackedSet]:
    """Take sets that dominate all others with their longest item out of `counts` (items per length).

    With the longest item go: a partner that fills the sequence exactly; or
    else, if no two items fit beside it, the longest that does; or nothing, if none fits.
    """
    capacity, found, changed = len(counts) - 1, [], True
    while changed:
        changed = False
        for a in range(capacity, 0, -1):
            while counts[a]:
                left, others = capacity - a, counts.copy()
                others[a] -= 1
                fitting = np.flatnonzero(others[:left + 1])
                if not len(fitting):
                    found.append(PackedSet([a], int(counts[a]) if a > left else 1))
                    counts[a] -= found[-1].times
                else:
                    b, small = int(fitting[-1]), int(fitting[0])
                    second = small if others[small] > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
                    if b < left and small + second <= left:
                        break
                    # Taking the longest partner leaves the smallest items, so the condition holds for all of these.
                    times = int(counts[a] // 2 if a == b else min(counts[a], counts[b]))
                    found.append(PackedSet([a, b], times))
                    counts[a] -= times
                    counts[b] -= times
                changed = True
    return found


def best_fit(counts: np.ndarray) -> list[PackedSet]:
    """Pack all of `counts`, longest first: each item goes to the open sequence with the least room that suffices."""
    capacity = len(counts) - 1
    by_room: list[list[PackedSet]] = [[] for _ in counts]
    for a in range(capacity, 0, -1):
        left = int(counts[a])
        while left:
            room = next((r for r in range(a, capacity) if by_room[r]), capacity)
            part = by_room[room].pop() if by_room[room] else PackedSet([], left)
            each = min(room // a, left)  # a sequence just added to has the least room, so it takes items until none fits
            times = min(part.times, left // each)
            if part.lengths and times < part.times:
                by_room[room].append(PackedSet(part.lengths, part.times - times))
            by_room[room - each * a].append(PackedSet(part.lengths + [a] * each, times))
            left -= each * times
    return [part for parts in by_room for part in parts]


def packing_plan(counts: np.ndarray) -> pd.DataFrame:
    """Places for all items: those of `length` with ranks first_rank to last_rank go to one sequence each, from first_sequence on."""
    counts, used, sequence, rows = counts.copy(), np.zeros(len(counts), dtype=np.int64), 0, []
    for part in dominating_sets(counts) + best_fit(counts):
        offset = 0
        for length in part.lengths:
            rows.append((length, used[length], used[length] + part.times - 1, sequence, offset))
            used[length] += part.times
            offset += length
        sequence += part.times
    return pd.DataFrame(rows, columns=["length", "first_rank", "last_rank", "first_sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with sequence_id and offset. It needs doc_id, piece, length (1 to `capacity`) and ids_crc32, and is read several times.

    Rows that repeat are packed as often. Reruns agree, up to which of two equal rows goes where.
    """
    spark = pieces.sparkSession
    groups = pieces.count() // 50_000 + 1
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = keyed.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # a row per length
        counts[length] = n
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("_rank", F.row_number().over(within)).join(starts, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before") - 1)
    plan = spark.createDataFrame(packing_plan(counts), "length long, first_rank long, last_rank long, first_sequence long, offset long")
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),  # its size depends on the capacity alone
                         (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.select(*pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """All texts of `docs` in sequences of at most `capacity` tokens: a row per piece with its place.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    return pack(saved(tokenized_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in sequences of 1024 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"))
