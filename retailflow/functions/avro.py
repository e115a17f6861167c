"""Bare Avro payloads of the invoice record as Spark column functions.

Both directions are Arrow UDFs over whole Arrow batches, vectorised with
NumPy in `avro_binary`: a payload is a run of variable-length fields (zigzag
varints, length-prefixed UTF-8, little-endian doubles, union indexes), which
Spark SQL can only spell as very large expressions that overflow generated
code. No extra jar is needed, and the work runs on the executors.

The strict decoder fails the task on the first payload
that is not a valid datum (truncated, bytes left over, bad union index or
invalid UTF-8); a null payload (a tombstone) decodes to a null record, as
Spark's own `from_avro` does. The lenient form returns a reason instead,
`null_value` for a null payload.
Both work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions import avro_binary
from retailflow.schema import RECORD_SCHEMA

_KIND = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "long",
    T.DoubleType: "double",
}


def _layout(schema: T.StructType) -> list[tuple[str, str, bool]]:
    return [(f.name, _KIND[type(f.dataType)], f.nullable) for f in schema.fields]


# ---------------------------------------------------------------- encoding


def _encoder(schema: T.StructType):
    layout = _layout(schema)

    @F.arrow_udf(T.BinaryType())
    def encode_payload(record):
        from retailflow.functions import avro_binary as kernel

        if hasattr(record, "combine_chunks"):
            record = record.combine_chunks()
        columns = {name: record.field(name) for name, _, _ in layout}
        return kernel.encode(columns, layout)

    return encode_payload


_ENCODERS: dict = {}


def encode_record(schema: T.StructType = RECORD_SCHEMA, columns: dict[str, Column] | None = None
                  ) -> Column:
    """Column of bare Avro payloads of `schema`'s fields, read from same-named columns.

    The job fails when a field the record requires is null.
    """
    key = schema.json()
    if key not in _ENCODERS:
        _ENCODERS[key] = _encoder(schema)
    cols = [(columns[f.name] if columns and f.name in columns else F.col(f.name))
            .cast(f.dataType).alias(f.name) for f in schema.fields]
    return _ENCODERS[key](F.struct(*cols))


# ---------------------------------------------------------------- decoding


def _strict_decoder(schema: T.StructType):
    layout = _layout(schema)
    out_type = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

    @F.arrow_udf(out_type)
    def decode_payload(values):
        import numpy as np
        import pyarrow as pa

        from retailflow.functions import avro_binary as kernel

        columns, err = kernel.decode(values, layout)
        bad = np.flatnonzero((err != kernel.OK) & (err != kernel.NULL_VALUE))
        if bad.size:
            i = int(bad[0])
            raise ValueError(
                f"payload is not a valid Avro datum of the record ({kernel.REASONS[int(err[i])]}); "
                f"{bad.size} bad payload(s) in this batch, first at batch row {i}")
        absent = err == kernel.NULL_VALUE
        return pa.StructArray.from_arrays([columns[n] for n, _, _ in layout],
                                          names=[n for n, _, _ in layout],
                                          mask=pa.array(absent) if absent.any() else None)

    return decode_payload


def _lenient_decoder(schema: T.StructType):
    layout = _layout(schema)
    out_type = T.StructType(
        [T.StructField("ok", T.BooleanType(), False), T.StructField("reason", T.StringType(), True)]
        + [T.StructField(f.name, f.dataType, True) for f in schema.fields])

    @F.arrow_udf(out_type)
    def check_payload(values):
        import numpy as np
        import pyarrow as pa

        from retailflow.functions import avro_binary as kernel

        columns, err = kernel.decode(values, layout)
        reasons = np.array([None] + [kernel.REASONS[c] for c in sorted(kernel.REASONS)], object)
        ok = pa.array(err == 0, type=pa.bool_())
        reason = pa.array(reasons[err.astype(np.int64)], type=pa.string())
        names = ["ok", "reason"] + [n for n, _, _ in layout]
        return pa.StructArray.from_arrays([ok, reason] + [columns[n] for n, _, _ in layout],
                                          names=names)

    return check_payload


_DECODERS: dict = {}


def decode_record(value: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """Struct column of the decoded record; the task fails on an invalid payload.

    A null payload gives a null record.
    """
    key = ("strict", schema.json())
    if key not in _DECODERS:
        _DECODERS[key] = _strict_decoder(schema)
    return _DECODERS[key](value)


def check_record(value: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """Struct column (ok, reason, fields...): invalid payloads give ok=false and a reason."""
    key = ("lenient", schema.json())
    if key not in _DECODERS:
        _DECODERS[key] = _lenient_decoder(schema)
    return _DECODERS[key](value)


DECODE_REASONS = tuple(avro_binary.REASONS[c] for c in sorted(avro_binary.REASONS))
