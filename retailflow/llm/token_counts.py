"""Count the tokens of documents, huge ones in overlapping chunks.

A tokenizer first splits a text into words and never joins tokens across them.
Where a word starts, what follows depends only on the text from there on. So
chunks of a long text are encoded apart, wherever they begin: at the first word
start on which two neighbours agree, and which is far enough from the end of the
left one, both have come to read the text alike, and their counts are spliced.
Documents with neighbours that never agree are read again with longer overlaps.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import saved, small_batches, table

VOCABULARY = "byte_bpe_50k.json"
CHUNK = 32_768
OVERLAP = 256
#: Characters of chunks per task.
_TASK_CHARS = 4_000_000
#: Characters of words whose counts a task remembers before it starts anew.
_KNOWN_CHARS = 4_000_000
#: Two white spaces in a row, which the tokenizer may join.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2}")
_SEAM = "array<struct<at:int,tokens:int>>"


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """A byte-level tokenizer from its .json file. Others may change text before they split it, and are refused."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    if tokenizer.normalizer is not None or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words_apart(tokenizer):
    """A function that cuts a text where no token can span, so that the counts of its parts add up.

    Such places are before a single white space after a word. A text with more white space in a row or a special token stays whole.
    """
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    apart = tokenizer.pre_tokenizer.use_regex and not tokenizer.pre_tokenizer.add_prefix_space

    def cut(text: str) -> list[str]:
        if not apart or _SPACES.search(text) or any(s in text for s in special):
            return [text]
        # Spark's texts are UTF-8, which has no lone surrogates.
        return text.replace(" ", "\ud800 ").replace("\n", "\ud800\n").split("\ud800")

    return cut


def token_count(path: str):
    """A column function: tokens of a text, 0 for null. Each different word is encoded once, as most come often."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(path)
        cut, known, chars = words_apart(tokenizer), {}, 0
        for batch in texts:
            out = []
            for at in range(0, len(batch), 64):
                some = [cut(t or "") for t in batch.iloc[at:at + 64]]
                new = list({word for words in some for word in words if word not in known})
                known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                out += [sum(map(known.__getitem__, words)) for words in some]
                chars += sum(map(len, new))
                if chars > _KNOWN_CHARS:
                    known, chars = {}, 0
            yield pd.Series(out, dtype="int64")

    return count


def word_starts(tokenizer, text: str) -> tuple[list[tuple[int, int]], int]:
    """(character, tokens before it) of every word, and the number of all tokens."""
    found = tokenizer.encode(text, add_special_tokens=False)
    words = found.word_ids
    starts = [i for i in range(len(words)) if not i or words[i] != words[i - 1]]
    offsets = found.offsets
    return [(offsets[i][0], i) for i in starts], len(words)


def _chunk_tokens(long: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """Tokens of every chunk of `long` (row, text), and word starts near both of its ends, counted from the seam there."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                starts = range(0, len(text), chunk)
                for first in range(0, len(starts), 64):
                    yield pd.DataFrame([(row, first + i, at + chunk >= len(text), text[at:at + chunk + overlap])
                                        for i, at in enumerate(starts[first:first + 64])], columns=["row", "chunk", "last", "text"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        # A word can't reach further back from the end than this without its start being there too.
        margin = 4 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
        for batch in batches:
            rows = []
            for row, i, last, text in batch.itertuples(index=False):
                starts, n = word_starts(tokenizer, text)
                sure = len(text) - margin
                rows.append((row, i, n, last, [{"at": at, "tokens": k} for at, k in starts if at <= overlap],
                             [{"at": at - chunk, "tokens": k} for at, k in starts if chunk <= at <= sure]))
            yield pd.DataFrame(rows, columns=["row", "chunk", "tokens", "last", "head", "tail"])

    chars = long.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = long.select("row", "text").mapInPandas(cut, "row long, chunk int, last boolean, text string")
    return (chunks.repartition(int(chars // _TASK_CHARS) + 1, "row", "chunk")
            .mapInPandas(encode, f"row long, chunk int, tokens long, last boolean, head {_SEAM}, tail {_SEAM}"))


def spliced_counts(long: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """row and n_tokens of every row of `long` (row: distinct numbers, text), encoded in chunks of `chunk` characters."""
    done = None
    while True:
        chunks = saved(_chunk_tokens(long, path, chunk, overlap), "token-chunks")
        right = chunks.filter("chunk > 0").select("row", (F.col("chunk") - 1).alias("chunk"), "head")
        seams = chunks.filter("NOT last").select("row", "chunk", "tail").join(right, ["row", "chunk"])
        at = F.array_min(F.array_intersect("tail.at", "head.at"))
        before = lambda side: F.filter(side, lambda s: s["at"] == F.col("at"))[0]["tokens"]
        spliced = seams.withColumn("at", at).select("row", F.when(F.col("at").isNotNull(), before("tail") - before("head")).alias("tokens"))
        # A chunk counts up to its seam with the next one, the last chunk to its end.
        parts = chunks.filter("last").select("row", "tokens").unionAll(spliced)
        counts = saved(parts.groupBy("row").agg(F.sum("tokens").alias("n_tokens"), F.bool_or(F.col("tokens").isNull()).alias("open")), "spliced-tokens")
        found = counts.filter("NOT open").select("row", "n_tokens")
        done = found if done is None else done.unionAll(found)
        if counts.filter("open").isEmpty():
            return done
        long = long.join(counts.filter("open").select("row"), "row", "left_semi")
        chunk, overlap = 4 * chunk, 16 * overlap


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes and n_tokens for every row of `docs` (doc_id, text); other columns are ignored.

    Counts are those of the tokenizer for the whole text: nothing is added or
    cut, and its special tokens are recognised in texts. Null and empty texts
    have none. Rows count each by itself, also if they repeat or lack a doc_id.
    """
    rows = small_batches(docs).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = rows.filter(~is_long).select("doc_id", "n_bytes", token_count(tokenizer_file)("text").alias("n_tokens"))
    long = saved(rows.filter(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    counts = spliced_counts(long.select("row", "text"), tokenizer_file, chunk, overlap)
    return short.unionAll(long.select("row", "doc_id", "n_bytes").join(counts, "row").select("doc_id", "n_bytes", "n_tokens"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a sequence of 1024."""
    counts = count_tokens(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
