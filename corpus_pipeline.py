"""Prepare the documents of a data folder for language-model training.

STAGES lists the steps in order. Each is a function of (spark, docs, sf_dir)
over all that the step before it kept; run() applies them to the documents
table and writes every step's result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.language import UNDETERMINED, identify_languages, train_language_model
from retailflow.llm.mixing import cycled_weights, mix_documents
from retailflow.llm.ngram_join import ngram_classes
from retailflow.llm.packing import pack_documents
from retailflow.llm.personal_data import mask_documents
from retailflow.llm.tables import saved, table


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of `docs`, also those with a dot in their name."""
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null texts and texts without a letter); fill in missing languages."""
    whole = F.struct(*_columns(docs)).alias("doc")  # so that its columns can't clash with those that are added
    found = identify_languages(docs.select(whole, "text"), train_language_model(docs)).filter(F.col("lang_pred") != UNDETERMINED)
    filled = {"lang": F.coalesce("doc.lang", "lang_pred")}
    return found.select(*[filled.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones: that with the smallest doc_id, or one without if none has any.

    Rows count each by itself, also if they share a doc_id or have none.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = ngram_classes(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "class_id")
    known = rows.select("doc_id", "_row").join(classes, "_row")
    first = known.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row").alias("_first"))
    copies = saved(known.join(first, "class_id").filter("_row != _first").select("_row"), "near-copies")
    return rows.join(copies, "_row", "left_anti").select(*_columns(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses and numbers of persons by their kind."""
    return mask_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by weight, repeating documents of sources that have too few."""
    return mix_documents(docs, cycled_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("identify languages", keep_identified),
    ("drop near duplicates", drop_near_duplicates),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus: a row per document piece with its sequence and place."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
