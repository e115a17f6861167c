"""Country-partitioned Parquet datasets: land, read back, count.

Reads always go through the dataset *root* with an explicit schema:

* at the root, Spark honours a streaming sink's commit log (`_spark_metadata`),
  so files of a failed or unfinished batch are never counted;
* with an explicit schema the partition values stay text (`007` stays `007`,
  `nan` stays `nan`); escaped characters such as `/` are restored.

Partition columns come back last from Spark, so results are reselected in
record order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.schema import LANDED_RECORD_SCHEMA, PARTITION_COLUMNS
from retailflow.session import path_exists


def require_path(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"Parquet path does not exist: {path}")


def read_landed(spark: SparkSession, root: str, schema: T.StructType = LANDED_RECORD_SCHEMA
                ) -> DataFrame:
    """The committed rows of a landed dataset, columns in `schema` order."""
    require_path(spark, root)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def count_rows(spark: SparkSession, root: str, schema: T.StructType = LANDED_RECORD_SCHEMA
               ) -> DataFrame:
    """One row, row_count: the committed rows of the dataset at `root`."""
    return read_landed(spark, root, schema).agg(F.count(F.lit(1)).alias("row_count"))


def row_count(spark: SparkSession, root: str, schema: T.StructType = LANDED_RECORD_SCHEMA) -> int:
    return int(count_rows(spark, root, schema).first()["row_count"])


def rows_per_partition(spark: SparkSession, root: str, schema: T.StructType = LANDED_RECORD_SCHEMA,
                       partition: str = "Country", distinct_of: str | None = "InvoiceNo"
                       ) -> DataFrame:
    """Committed rows (and distinct `distinct_of` values) per partition value."""
    df = read_landed(spark, root, schema)
    aggs = [F.count(F.lit(1)).alias("rows")]
    if distinct_of:
        aggs.append(F.countDistinct(distinct_of).alias("invoices"))
    return df.groupBy(partition).agg(*aggs)


def write_partitioned(df: DataFrame, root: str, partition_by: tuple[str, ...] = PARTITION_COLUMNS,
                      mode: str = "append") -> None:
    """Batch append, one folder per partition value; earlier files are left in place.

    No shuffle: each task writes its own rows per partition value, so a hot
    value (most lines from one country) is spread over all tasks.
    """
    df.write.mode(mode).partitionBy(*partition_by).parquet(root)
