"""The invoice-line record: one StructType from which every other form is derived.

The wire format is positional, so field order here is binding for the
Avro payload, the SQL tables and the landed Parquet datasets alike.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Default topic name of the invoice stream.
DEFAULT_TOPIC = "ecommerce-transactions"

RECORD_FIELDS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Fields the record declares as optional (Avro unions with null first).
OPTIONAL_FIELDS = ("Description", "CustomerID")

# Fields the archive target declares NOT NULL.
REQUIRED_FIELDS = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "Country")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType(), False),
        T.StructField("StockCode", T.StringType(), False),
        T.StructField("Description", T.StringType(), True),
        T.StructField("Quantity", T.IntegerType(), False),
        T.StructField("InvoiceDate", T.StringType(), False),
        T.StructField("UnitPrice", T.DoubleType(), False),
        T.StructField("CustomerID", T.LongType(), True),
        T.StructField("Country", T.StringType(), False),
    ]
)

# Version 2 of the record appends the sales channel. Its messages have a topic of their own, as payloads name no version.
CHANNEL = "SalesChannel"
CHANNEL_TOPIC = f"{DEFAULT_TOPIC}-v2"
CHANNEL_RECORD_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(CHANNEL, T.StringType(), True)])

# The same record with every column nullable, as Parquet reads it back.
LANDED_RECORD_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in RECORD_SCHEMA.fields]
)

ENRICHED_SCHEMA = T.StructType(
    LANDED_RECORD_SCHEMA.fields
    + [
        T.StructField("InvoiceDateParsed", T.TimestampType(), True),
        T.StructField("TotalAmount", T.DoubleType(), True),
    ]
)

ENRICHED_FIELDS = tuple(f.name for f in ENRICHED_SCHEMA.fields)

# Envelope of one message, shaped like a Kafka source row.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

PARTITION_COLUMNS = ("Country",)
