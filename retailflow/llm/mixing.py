"""Mix document sources to target weights.

Each document gets a hash-random key. Within a source, documents are taken in
key order until the source's word budget is reached; a source whose budget
exceeds its size is repeated for whole epochs first. The document at the cut
gives only its first words, so a source meets its budget exactly.

The cut is found from distributed prefix sums: word counts per range of keys,
then the rows of the one range that holds the cut. After that each row needs
only its source's cut key to know what is taken from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.tables import saved, table, word_count

#: Key ranges per source: the top 16 bits of the 64-bit key.
_RANGE_SHIFT = 48


def source_targets(totals: DataFrame, weights: DataFrame, budget: float | None = None,
                   max_epochs: int = 3) -> DataFrame:
    """Words to take from each source: columns source, source_size, target.

    `totals` (source, source_size) and `weights` (source, weight) have one row
    per source; null is a source like any other. `budget` (default: all words)
    is shared by weight. No target exceeds `max_epochs` times its source's
    size; what is over is shared among the other sources by weight. Sources
    without a positive weight get 0.
    """
    rows = (totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left")
            .select("t.source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)).cast("double"), F.lit(0.0)).alias("weight"))
            .withColumn("cap", (F.col("source_size") * max_epochs).cast("double")))
    everything = Window.partitionBy(F.lit(0))  # one row per source
    # A source is full when the level that fills it leaves the whole within the budget.
    by_level = everything.orderBy("level", "source").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("level", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")))
            .withColumn("budget", F.lit(float(budget)) if budget is not None
                        else F.sum("source_size").over(everything).cast("double"))
            .withColumn("weights", F.sum("weight").over(everything)))
    usable = F.col("level").isNotNull()
    rows = (rows.withColumn("below", F.sum(F.when(usable, F.col("cap")).otherwise(0.0)).over(by_level))
            .withColumn("above", F.col("weights") - F.sum("weight").over(by_level))
            .withColumn("full", usable & (F.col("below") + F.col("level") * F.col("above") <= F.col("budget"))))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(open_weight > 0, F.col("weight") * rest / open_weight).otherwise(0.0)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.greatest(F.lit(0.0), F.least("cap", share)))
    return rows.select("source", "source_size", target.alias("target"))


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source is cut: targets with epochs, cut_key, cut_words and cut_size.

    `sizes` has source, mix_key and size. Documents with a key below `cut_key`
    are taken once more than `epochs` times; those at the key share `cut_words`
    of their `cut_size` words (one document, unless rows repeat).
    """
    words = F.round("target").cast("long")
    plan = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size")))
                              .otherwise(0).cast("long"))
    plan = plan.withColumn("rest", words - F.col("epochs") * F.col("source_size"))
    ranged = sizes.withColumn("key_range", F.shiftright("mix_key", _RANGE_SHIFT))
    upto = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, 0)
    sums = (ranged.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(upto) - F.col("words")))
    edges = (sums.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
             .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
             .select("s.source", "key_range", (F.col("rest") - F.col("before")).alias("left")))
    inside = (ranged.alias("r").join(edges.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source"))
                                     & (F.col("r.key_range") == F.col("e.key_range")))
              .groupBy("r.source", "mix_key", "left").agg(F.sum("size").alias("cut_size")))
    by_key = Window.partitionBy("source").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (inside.withColumn("cut_words", F.col("left") - F.sum("cut_size").over(by_key) + F.col("cut_size"))
            .filter((F.col("cut_words") >= 0) & (F.col("cut_words") < F.col("cut_size"))))
    return (plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
            .select("p.source", "source_size", "target", "epochs", F.col("mix_key").alias("cut_key"), "cut_words", "cut_size"))


def mix_key(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit("mix"))


def _extra() -> Column:
    """Words taken beyond whole epochs."""
    at_cut = F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size")).cast("long")
    return (F.when(F.col("mix_key") < F.col("cut_key"), F.col("size"))
            .when(F.col("mix_key") == F.col("cut_key"), at_cut).otherwise(F.lit(0)).cast("long"))


def mix_sizes(sizes: DataFrame, weights: DataFrame, budget: float | None = None, max_epochs: int = 3) -> DataFrame:
    """`sizes` (source, mix_key, size and any other columns) with what the mix takes of each row.

    Adds source_size, target, epochs (whole copies), extra (words of one more
    copy, from its start) and taken. `sizes` is read three times; pass a saved table.
    Reruns agree, as keys are hashes of the ids. An empty table gives no rows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = saved(source_cuts(sizes, source_targets(totals, weights, budget, max_epochs)), "mix-plan")
    kept = [F.col(f"d.`{c}`") for c in sizes.columns]
    joined = (sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
              .select(*kept, "source_size", "target", "epochs", "cut_key", "cut_words", "cut_size"))
    return (joined.withColumn("extra", _extra()).withColumn("taken", F.col("size") * F.col("epochs") + F.col("extra"))
            .drop("cut_key", "cut_words", "cut_size"))


def document_sizes(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select("doc_id", "source", mix_key(F.col("doc_id")).alias("mix_key"),
                       word_count(F.col("text")).alias("size"), *more)


def mix_documents(docs: DataFrame, weights: DataFrame, budget: float | None = None, max_epochs: int = 3) -> DataFrame:
    """The mixed corpus: documents repeated as often as the mix takes them, with the columns of `docs`.

    `docs` needs doc_id, text and source. The copy at a source's cut keeps
    only the words that still fit; documents without words are never taken.
    """
    sizes = saved(document_sizes(docs).select("source", "mix_key", "size"), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = saved(source_cuts(sizes, source_targets(totals, weights, budget, max_epochs)), "mix-plan")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(whole.alias("doc"), F.col("source").alias("mix_source"), mix_key(F.col("doc_id")).alias("mix_key"),
                       word_count(F.col("text")).alias("size"))
    rows = rows.join(plan, F.col("mix_source").eqNullSafe(F.col("source"))).withColumn("extra", _extra())
    partial = (F.col("extra") > 0) & (F.col("extra") < F.col("size"))
    copies = F.col("epochs").cast("int") + (F.col("extra") > 0).cast("int")
    rows = (rows.filter((F.col("size") > 0) & (copies > 0))
            .select("doc", "extra", partial.alias("partial"), copies.alias("copies"),
                    F.explode(F.sequence(F.lit(1), copies)).alias("copy")))
    first_words = F.regexp_substr("doc.text", F.concat(
        F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("extra").cast("string"), F.lit("}+")))
    text = F.when(F.col("partial") & (F.col("copy") == F.col("copies")), first_words).otherwise(F.col("doc.text"))
    columns = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in ("text", "n_chars")]
    mixed = rows.select(*columns, text.alias("text"), *([F.length(text).cast("long").alias("n_chars")] if "n_chars" in docs.columns else []))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns])


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, ... for the sources in code-point order, null last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())  # one row per source
    return (docs.select("source").distinct()
            .select("source", ((F.row_number().over(order) - 1) % 3 + 1).cast("double").alias("weight")))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from every document."""
    sizes = saved(document_sizes(table(spark, sf_dir, "documents")), "mix-sizes")
    return (mix_sizes(sizes, cycled_weights(sizes))
            .select("doc_id", "size", "source_size", "target", "taken", "epochs", "source"))
