"""Quality rules for documents, with cutoffs whose false rejections are bounded.

Fixed rules drop very short and very repetitive texts. Further measures get
their cutoffs from labelled documents: one fixed sequence of levels tightens
all measures together, and every stratum takes the last level before the exact
(Clopper-Pearson) upper bound on the share of good documents that any measure
rejects first exceeds the allowed risk. As a sequence stops at its first
failure, only the strata share the error probability (Bonferroni correction):
with the defaults, a stratum gets cutoffs from about 200 good labels on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import saved, table

WINDOW = 8
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Per measure: its expression, and its cutoffs at the first and the last level. High values are the bad ones where cutoffs fall.
MEASURES: dict[str, tuple[str, float, float]] = {
    "symbol_share": ("n_symbols / word_chars", 0.25, 0.01),
    "repeat_share": ("n_repeat_words / n_words", 0.3, 0.2),
    "dup_lines_per_100_words": ("100 * n_dup_lines / n_words", 10.0, 1.0),
    "long_words": ("word_chars / n_words", 12.0, 6.0),
    "short_words": ("word_chars / n_words", 2.0, 4.0),
}
#: Levels from loose to strict; each changes a cutoff by the same factor.
LEVELS = 50
#: Strata by length: documents of under 100, under 1,000, and more words.
LENGTHS = (100, 1000)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of `window` words found at least twice, the first one included."""
    if len(words) <= window:
        return 0
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    n = len(h) - window + 1
    key = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + h[i:i + n]
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(h) + 1, dtype=np.int64)
    edges[:n] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The COUNTS of one text; all 0 for null."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # at ASCII white space
    lines = Counter(line for line in data.split(b"\n") if line.strip())
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)),
            sum(lines.values()) - len(lines), repeated_words(words))


def quality_counts(text: str) -> Column:
    """The COUNTS of a text column, as a struct."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_counts(t) for t in batch], columns=list(COUNTS))

    return count(text)


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _binomial_cdf(k: int, n: int, p: float) -> float:
    terms = [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(k + 1)]
    top = max(terms)
    return min(1.0, exp(top) * sum(exp(t - top) for t in terms))


def upper_bound(rejected: int, good: int, error: float) -> float:
    """Clopper-Pearson upper bound on a share, after `rejected` of `good`; it fails with probability `error` at most."""
    if rejected >= good:
        return 1.0
    low, high = rejected / good, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if _binomial_cdf(rejected, good, mid) < error else (mid, high)
    return high


def choose_levels(held_out: pd.DataFrame, risk: float = 0.02, error: float = 0.05) -> dict[int, int]:
    """The strictest safe level per stratum, from counts of good documents per level that first rejects them.

    `held_out` has stratum, level (LEVELS: never rejected) and good (documents).
    A stratum for which no level is safe is missing.
    """
    chosen = {}
    for stratum, part in held_out.groupby("stratum"):
        first = np.bincount(part.level, weights=part.good, minlength=LEVELS + 1).astype(int)
        for level, rejected in enumerate(np.cumsum(first[:LEVELS])):
            if upper_bound(int(rejected), int(first.sum()), error / (len(LENGTHS) + 1)) > risk:
                break
            chosen[int(stratum)] = level
    return chosen


def _stratum() -> Column:
    return sum((F.col("n_words") >= n).cast("int") for n in LENGTHS)


def rejecting_level() -> Column:
    """The first level at which any measure rejects a document with COUNTS; LEVELS if none does."""
    levels = []
    for expression, loose, strict in MEASURES.values():
        value = F.when((F.col("n_words") > 0) & (F.col("word_chars") > 0), F.expr(expression))
        passed = F.floor(F.log(value / loose) / (log(strict / loose) / (LEVELS - 1)))  # the last level whose cutoff it keeps
        levels.append(F.when(value > 0, F.greatest(F.lit(0), passed + 1)))
    return F.least(F.lit(LEVELS), *levels).cast("int")


def learn_levels(counts: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> dict[int, int]:
    """Levels from all labelled documents that pass the base rules: `labels` has doc_id and quality (1: good).

    Only counts per stratum and level reach the driver.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct().join(counts.filter(~base_failed()), "doc_id")
    held_out = good.groupBy(_stratum().alias("stratum"), rejecting_level().alias("level")).agg(F.count(F.lit(1)).alias("good"))
    return choose_levels(held_out.toPandas(), risk, error)


def within_levels(levels: dict[int, int]) -> Column:
    """Whether a document with COUNTS passes the cutoffs of its stratum."""
    passes = F.lit(True)
    for stratum, level in levels.items():
        passes = passes & ((_stratum() != stratum) | (rejecting_level() > level))
    return passes


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """doc_id, the COUNTS, base_failed and kept for every row of `docs` (doc_id, text).

    Null and empty texts have no words and fail the base rules. Without
    labels no cutoff is safe, so only the base rules decide.
    """
    counts = saved(docs.select("doc_id", quality_counts("text").alias("c")).select("doc_id", "c.*"), "quality-counts")
    levels = learn_levels(counts, labels, risk, error)
    return counts.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within_levels(levels))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the corpus keeps it."""
    return apply_quality_rules(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
