"""Vectorised encoding and decoding of bare Avro datums of a flat record, per Arrow batch.

A batch of payloads is an Arrow binary array: one offsets buffer and one data
buffer. Decoding walks the record field by field for all rows at once, keeping
a read position per row in a NumPy array; encoding computes every row's field
sizes, then scatters each field's bytes into one output buffer. The per-row
cost is a handful of array operations instead of a Python loop. Only the fields kinds of the invoice
record are supported: string, int, long, double and ["null", x] unions.

This module needs only NumPy and PyArrow, so it runs inside Spark's Python
workers without the rest of the package.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

OK = 0
TRUNCATED = 1
TRAILING_BYTES = 2
BAD_UNION = 3
BAD_UTF8 = 4
NULL_VALUE = 5

# Reason names of payloads that are not a valid datum, by code.
REASONS = {
    TRUNCATED: "truncated",
    TRAILING_BYTES: "trailing_bytes",
    BAD_UNION: "bad_union",
    BAD_UTF8: "bad_utf8",
    NULL_VALUE: "null_value",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
}


class _Cursor:
    """Read positions of every row of one batch, and the first error of each row."""

    def __init__(self, values: pa.Array):
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if values.type != pa.binary():
            values = values.cast(pa.binary())
        n = len(values)
        bufs = values.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int32, count=values.offset + n + 1)[values.offset:]
        raw = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
        # One padding byte keeps masked-out reads in bounds.
        self.data = np.concatenate([raw, np.zeros(9, np.uint8)])
        self.n = n
        self.pos = offsets[:-1].astype(np.int64)
        self.end = offsets[1:].astype(np.int64)
        self.err = np.zeros(n, np.int8)
        if values.null_count:
            self.err[np.asarray(values.is_null(), dtype=bool)] = NULL_VALUE

    def live(self) -> np.ndarray:
        return self.err == OK

    def fail(self, mask: np.ndarray, code: int) -> None:
        self.err[mask & (self.err == OK)] = code

    def varint(self, active: np.ndarray, max_bytes: int) -> np.ndarray:
        """Zigzag varints at the rows in `active`; advances their positions."""
        val = np.zeros(self.n, np.uint64)
        used = np.zeros(self.n, np.int64)
        cont = active & self.live()
        for k in range(max_bytes):
            if not cont.any():
                break
            p = self.pos + k
            short = cont & (p >= self.end)
            self.fail(short, TRUNCATED)
            cont &= ~short
            b = self.data[np.where(cont, p, 0)].astype(np.uint64)
            val |= np.where(cont, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
            used += cont
            cont &= (b & np.uint64(0x80)) != 0
        # A varint still running after its longest legal length is malformed.
        self.fail(cont, TRUNCATED)
        ok = active & self.live()
        self.pos = np.where(ok, self.pos + used, self.pos)
        half = (val >> np.uint64(1)).view(np.int64)
        sign = (val & np.uint64(1)).view(np.int64)
        return np.where(ok, half ^ -sign, 0)

    def int32(self, active: np.ndarray) -> np.ndarray:
        v = self.varint(active, 5)
        self.fail(active & ((v < -(2**31)) | (v > 2**31 - 1)), TRUNCATED)
        return v

    def double(self, active: np.ndarray) -> np.ndarray:
        act = active & self.live()
        self.fail(act & (self.pos + 8 > self.end), TRUNCATED)
        act &= self.live()
        idx = np.where(act, self.pos, 0)[:, None] + np.arange(8)
        out = self.data[idx].copy().view("<f8").reshape(self.n)
        self.pos = np.where(act, self.pos + 8, self.pos)
        return out

    def string(self, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.varint(active, 10)
        act = active & self.live()
        self.fail(act & (length < 0), TRUNCATED)
        act &= self.live()
        self.fail(act & (length > self.end - self.pos), TRUNCATED)
        act &= self.live()
        start = np.where(act, self.pos, 0)
        length = np.where(act, length, 0)
        self.pos = self.pos + length
        return start, length

    def union_index(self, active: np.ndarray) -> np.ndarray:
        idx = self.varint(active, 5)
        self.fail(active & (idx != 0) & (idx != 1), BAD_UNION)
        return idx


def _validity(valid: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(valid, bitorder="little"))


def _string_array(cur: _Cursor, start, length, valid) -> pa.Array:
    length = np.where(valid, length, 0)
    offsets = np.zeros(cur.n + 1, np.int64)
    np.cumsum(length, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        idx = np.repeat(start - offsets[:-1], length) + np.arange(total)
        body = cur.data[idx]
    else:
        body = np.zeros(0, np.uint8)
    return pa.Array.from_buffers(
        pa.string(),
        cur.n,
        [_validity(valid), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(body)],
    )


def _utf8_rows_invalid(arr: pa.Array) -> np.ndarray:
    """Rows of a string array holding bytes that are not UTF-8 (slow path, rare)."""
    try:
        arr.validate(full=True)
        return np.zeros(len(arr), bool)
    except pa.ArrowInvalid:
        pass
    raw = arr.view(pa.binary())
    bad = np.zeros(len(arr), bool)
    for i, item in enumerate(raw.to_pylist()):
        if item is None:
            continue
        try:
            item.decode("utf-8")
        except UnicodeDecodeError:
            bad[i] = True
    return bad


def decode(values: pa.Array, fields: list[tuple[str, str, bool]]):
    """Decode a batch of payloads.

    `fields` lists (name, avro type, optional) in record order. Returns the
    decoded Arrow arrays by name (null where a row failed) and an int8 array
    of error codes, OK for rows that decoded using all their bytes.
    """
    cur = _Cursor(values)
    everyone = np.ones(cur.n, bool)
    raw = []
    for name, kind, optional in fields:
        present = everyone
        if optional:
            present = cur.union_index(everyone) == 1
        if kind == "string":
            raw.append((name, kind, present, cur.string(present)))
        elif kind == "int":
            raw.append((name, kind, present, cur.int32(present)))
        elif kind == "long":
            raw.append((name, kind, present, cur.varint(present, 10)))
        elif kind == "double":
            raw.append((name, kind, present, cur.double(present)))
        else:
            raise ValueError(f"unsupported Avro type {kind!r} for field {name}")
    cur.fail(cur.pos != cur.end, TRAILING_BYTES)

    columns = {}
    strings = []
    for name, kind, present, data in raw:
        valid = present & cur.live()
        if kind == "string":
            arr = _string_array(cur, data[0], data[1], valid)
            strings.append((name, valid))
        else:
            arr = pa.array(data, type=_ARROW_TYPES[kind], mask=~valid)
        columns[name] = arr
    for name, _ in strings:
        bad = _utf8_rows_invalid(columns[name])
        if bad.any():
            cur.fail(bad, BAD_UTF8)
    if not cur.live().all():
        live = cur.live()
        for name, kind, present, data in raw:
            keep = present & live
            if kind == "string":
                columns[name] = _string_array(cur, data[0], data[1], keep)
            else:
                columns[name] = pa.array(data, type=_ARROW_TYPES[kind], mask=~keep)
    return columns, cur.err


# ---------------------------------------------------------------- encoding


def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)


def _varint_bytes(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n x 10 byte matrix, byte count) of unsigned varints."""
    n = len(z)
    out = np.zeros((n, 10), np.uint8)
    size = np.ones(n, np.int64)
    rest = z.copy()
    for k in range(10):
        group = (rest & np.uint64(0x7F)).astype(np.uint8)
        rest = rest >> np.uint64(7)
        more = rest != 0
        out[:, k] = group | np.where(more, 0x80, 0).astype(np.uint8)
        size += more
    return out, size


class _Writer:
    """Output byte positions of every row while the record is written field by field."""

    def __init__(self, n: int):
        self.n = n
        self.parts = []  # (kind, payload) in record order
        self.size = np.zeros(n, np.int64)

    def add_varint(self, z: np.ndarray, active: np.ndarray) -> None:
        mat, size = _varint_bytes(z)
        size = np.where(active, size, 0)
        self.parts.append(("varint", (mat, size)))
        self.size += size

    def add_fixed(self, mat: np.ndarray, active: np.ndarray) -> None:
        size = np.where(active, mat.shape[1], 0)
        self.parts.append(("fixed", (mat, size)))
        self.size += size

    def add_bytes(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        self.parts.append(("bytes", (data, start, length)))
        self.size += length

    def finish(self) -> pa.Array:
        offsets = np.zeros(self.n + 1, np.int64)
        np.cumsum(self.size, out=offsets[1:])
        body = np.zeros(int(offsets[-1]), np.uint8)
        pos = offsets[:-1].copy()
        for kind, payload in self.parts:
            if kind in ("varint", "fixed"):
                mat, size = payload
                for k in range(mat.shape[1]):
                    rows = size > k
                    if not rows.any():
                        break
                    body[pos[rows] + k] = mat[rows, k]
                pos += size
            else:
                data, start, length = payload
                total = int(length.sum())
                if total:
                    lead = np.zeros(self.n + 1, np.int64)
                    np.cumsum(length, out=lead[1:])
                    within = np.arange(total) - np.repeat(lead[:-1], length)
                    body[np.repeat(pos, length) + within] = data[np.repeat(start, length) + within]
                pos += length
        otype, odtype = (pa.binary(), np.int32) if offsets[-1] < 2**31 else (pa.large_binary(), np.int64)
        return pa.Array.from_buffers(otype, self.n, [None, pa.py_buffer(offsets.astype(odtype)),
                                                     pa.py_buffer(body)])


def _string_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if arr.type != pa.string():
        arr = arr.cast(pa.string())
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32, count=arr.offset + n + 1)[arr.offset:]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    start = offsets[:-1].astype(np.int64)
    length = (offsets[1:] - offsets[:-1]).astype(np.int64)
    return data, start, length


def encode(columns: dict[str, pa.Array], fields: list[tuple[str, str, bool]]) -> pa.Array:
    """Bare Avro datums of a batch of records given as Arrow arrays by field name.

    Raises ValueError when a required field holds a null.
    """
    n = len(next(iter(columns.values())))
    w = _Writer(n)
    everyone = np.ones(n, bool)
    for name, kind, optional in fields:
        arr = columns[name]
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        present = ~np.asarray(arr.is_null(), dtype=bool) if arr.null_count else everyone
        if optional:
            branch = np.where(present, 2, 0).astype(np.uint8).reshape(n, 1)
            w.add_fixed(branch, everyone)
        elif arr.null_count:
            raise ValueError(f"required field {name} is null in {arr.null_count} row(s)")
        if kind == "string":
            data, start, length = _string_parts(arr)
            length = np.where(present, length, 0)
            w.add_varint(_zigzag(length), present)
            w.add_bytes(data, start, length)
        elif kind in ("int", "long"):
            values = np.asarray(arr.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            w.add_varint(_zigzag(values), present)
        elif kind == "double":
            values = np.asarray(arr.fill_null(0.0).to_numpy(zero_copy_only=False), dtype="<f8").copy()
            values[np.isnan(values)] = np.nan
            w.add_fixed(values.view(np.uint8).reshape(n, 8), present)
        else:
            raise ValueError(f"unsupported Avro type {kind!r} for field {name}")
    return w.finish()
