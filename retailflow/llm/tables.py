"""Input tables and saved intermediate results shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.session import table_path, work_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_BATCH_BYTES, _SPARK_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back.

    This cuts the lineage with a copy that outlives lost executors, and gives
    the planner the true size of the result, so it broadcasts only what is small.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(docs: DataFrame) -> DataFrame:
    """`docs`, whose texts the session will hand to Python in batches of 8 MB.

    Spark's own limit of 64 MB is reached by 10,000 ordinary texts, and a worker
    holds a batch several times over. A limit that the session has set is kept.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES, _SPARK_LIMIT) == _SPARK_LIMIT:
        conf.set(_BATCH_BYTES, "8m")
    return docs


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
