"""Identify the language of documents.

A sparse multinomial logistic regression on TF-IDF weighted character n-grams,
trained with follow-the-regularised-leader and elastic-net penalties, followed
by temperature calibration of its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import small_batches, table

BITS = 15
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), dtype=np.uint32, count=0x110000)


def language_grams(text: str | None) -> np.ndarray:
    """Hash buckets of all 1-, 2- and 3-grams of the lower-cased letters, other characters being gaps.

    Empty for null and for text without a letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    points = _letters()[points]
    if not points.any():
        return np.empty(0, dtype=np.uint32)
    c = np.concatenate(([0], points, [0])).astype(np.uint32)
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
    kept = (one[c > 0], two[(c[:-1] | c[1:]) > 0], three[c[1:-1] > 0])
    return np.concatenate([(h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS) for h in kept])


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # for each bucket, its IDF times the weight for each language
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, grams: np.ndarray) -> np.ndarray:
        return np.bincount(grams, minlength=1 << BITS) @ self.table / len(grams) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its calibrated probability; `und` and 0 if there is no letter."""
        grams = language_grams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(grams) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all `docs` each bucket occurs, and the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(1 << BITS, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                present = np.zeros(1 << BITS, dtype=bool)
                present[language_grams(text)] = True
                seen += present
                rows += 1
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"gram": np.append(found, -1), "docs": np.append(seen[found], rows)})

    sums = small_batches(docs).select("text").mapInPandas(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs")).toPandas()
    out = np.zeros(1 << BITS, dtype=np.int64)
    grams = sums[sums.gram >= 0]
    out[grams.gram.to_numpy()] = grams.docs.to_numpy()
    return out, int(sums[sums.gram < 0].docs.sum())


def fit_language_model(texts: Sequence[str], languages: Sequence[str], idf: np.ndarray, epochs: int = 4, alpha: float = 2.0,
                       beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4, calibration: int = 5) -> LanguageModel:
    """Fit on labelled texts in the given order; every `calibration`-th one is kept to set the temperature."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    rows = []
    for text, lang in zip(texts, languages, strict=True):
        grams, counts = np.unique(language_grams(text), return_counts=True)
        if len(grams):
            rows.append((grams, (idf[grams] * counts / counts.sum())[:, None], names.index(lang)))
    held = rows[::calibration] if len(rows) > calibration else rows
    fit = [r for i, r in enumerate(rows) if i % calibration] if len(rows) > calibration else rows
    z = np.zeros(((1 << BITS) + 1, len(names)))
    n = np.zeros_like(z)

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for grams, values, label in fit:
            at, x = np.append(grams, 1 << BITS), np.append(values, [[1.0]], axis=0)
            w = weights(at)
            error = _softmax((x * w).sum(axis=0))
            error[label] -= 1
            g = x * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange((1 << BITS) + 1))
    model = LanguageModel(names, idf[:, None] * w[:-1], w[-1])
    if held:
        logits = np.array([(v * w[g]).sum(axis=0) + w[-1] for g, v, _ in held])
        labels = np.array([label for _, _, label in held])
        steps = np.geomspace(0.05, 20, 121)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), labels] + 1e-12).mean() for t in steps]
        model.temperature = float(steps[int(np.argmin(loss))])
    return model


def train_language_model(docs: DataFrame, max_per_language: int = 1000) -> LanguageModel:
    """Train on `docs` (doc_id, text, lang); rows with a null text or lang are left out.

    Document frequencies cover all rows. The regression is fitted on a sample
    of about `max_per_language` documents of each language, chosen by a hash of the id.
    """
    docs = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    seen, rows = document_frequencies(docs)
    idf = np.log((1 + rows) / (1 + seen)) + 1
    key = F.xxhash64("doc_id", F.lit("language"))
    counts = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("s.lang_share") * float(2 ** 63) * 2 - float(2 ** 63)
    shares = counts.select("lang", (F.lit(float(max_per_language)) / F.col("n")).alias("lang_share"))
    sample = (docs.withColumn("key", key).alias("d").join(F.broadcast(shares).alias("s"), "lang")  # one row per language
              .filter(F.col("key").cast("double") < share).select("text", "lang", "key").toPandas().sort_values(["key", "text"]))
    return fit_language_model(sample.text.tolist(), sample.lang.tolist(), idf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred and score, from the text alone. Columns with these names are replaced."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score"])

    # Taken for deterministic, a filter on the result would be moved below it and predict everything twice.
    out = small_batches(docs).withColumn("_language", predict.asNondeterministic()("text"))
    return out.withColumn("lang_pred", F.col("_language.lang_pred")).withColumn("score", F.col("_language.score")).drop("_language")


def held_out_fold(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(~held_out_fold()))
    return (identify_languages(docs.select("doc_id", "text", held_out_fold().alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
