"""retailflow: ingest retail invoice lines with Spark, from CSV exports through a message
topic to exactly-once, Country-partitioned Parquet, and report on them."""

__version__ = "0.1.0"
