"""Whole-record decoding with NumPy over Arrow batches, for full-width scans.

Native Spark string functions cost per character, which adds up when every
field of every record is decoded (loading the standard table). This decoder
runs inside ``mapInArrow``: each Arrow batch of fixed-length records becomes
a 2-D byte matrix, and every field is decoded for the whole batch at once
with table lookups and integer arithmetic. The rules are those of
:mod:`feedspark.functions.decode`; tests check that both agree.

Narrow scans keep the native expressions, which Catalyst prunes per query.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedspark.functions.decode import ASCII_SIGNED_DIGITS, FieldSource, quote_name, sql_string
from feedspark.layout import Item, Layout, Picture
from feedspark.session import ship_package
from feedspark.sources.records import item_sql

_CP037 = bytes(range(256)).decode("cp037")


def _utf8_tables(chars: str):
    """Per byte value: UTF-8 length and its first and second bytes."""
    lens = np.zeros(256, dtype=np.int64)
    first = np.zeros(256, dtype=np.uint8)
    second = np.zeros(256, dtype=np.uint8)
    for b, ch in enumerate(chars):
        enc = ch.encode("utf-8")
        lens[b] = len(enc)
        first[b] = enc[0]
        second[b] = enc[1] if len(enc) > 1 else 0
    return lens, first, second


_TEXT_CHARS = {
    "ebcdic": "".join(" " if b < 0x40 else _CP037[b] for b in range(256)),
    "ascii": "".join(" " if b < 0x20 else chr(b) for b in range(256)),
}
_TABLES = {k: _utf8_tables(v) for k, v in _TEXT_CHARS.items()}
_SPACE = {"ebcdic": 0x40, "ascii": 0x20}
_DIGIT0 = {"ebcdic": 0xF0, "ascii": 0x30}


@dataclass(frozen=True)
class FieldSpec:
    name: str
    offset: int
    length: int
    picture: Picture
    occurs: int = 0


def _text(m: np.ndarray, encoding: str) -> pa.Array:
    n, w = m.shape
    lens, first, second = _TABLES[encoding]
    blank = (m == _SPACE[encoding]) | (m < (0x40 if encoding == "ebcdic" else 0x20))
    keep_col = ~blank
    has = keep_col.any(axis=1)
    start = np.where(has, keep_col.argmax(axis=1), w)
    end = np.where(has, w - keep_col[:, ::-1].argmax(axis=1), w)
    cols = np.arange(w)
    keep = (cols >= start[:, None]) & (cols < end[:, None])
    sel = m[keep]
    sizes = lens[sel]
    out = np.empty(int(sizes.sum()), dtype=np.uint8)
    pos = np.cumsum(sizes) - sizes
    out[pos] = first[sel]
    two = sizes == 2
    out[pos[two] + 1] = second[sel[two]]
    row_bytes = (lens[m] * keep).sum(axis=1)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(row_bytes, out=offsets[1:])
    return pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(out))


def _to_arrow(value: np.ndarray, valid: np.ndarray, picture: Picture) -> pa.Array:
    dtype = picture.spark_type()
    mask = ~valid
    value = np.where(valid, value, 0)
    if isinstance(dtype, T.DecimalType):
        n = len(value)
        words = np.empty((n, 2), dtype=np.int64)
        words[:, 0] = value
        words[:, 1] = np.where(value < 0, -1, 0)
        validity = pa.array(valid).buffers()[1] if mask.any() else None
        return pa.Array.from_buffers(
            pa.decimal128(dtype.precision, dtype.scale), n, [validity, pa.py_buffer(words)], null_count=int(mask.sum())
        )
    if isinstance(dtype, T.IntegerType):
        fits = (value >= -(2 ** 31)) & (value < 2 ** 31)
        mask = mask | ~fits
        return pa.array(np.where(fits, value, 0).astype(np.int32), mask=mask)
    return pa.array(value.astype(np.int64), mask=mask)


# Place of each byte in the list of signed ASCII digits, -1 for all others.
_ASCII_SIGNED = np.array([ASCII_SIGNED_DIGITS.find(chr(b)) for b in range(256)], dtype=np.int64)


def _powers(k: int) -> np.ndarray:
    return (10 ** np.arange(k - 1, -1, -1, dtype=np.int64)).astype(np.int64)


def _zoned(m: np.ndarray, picture: Picture, encoding: str) -> pa.Array:
    d0 = _DIGIT0[encoding]
    if picture.signed:
        body, last = m[:, :-1], m[:, -1]
        if encoding == "ebcdic":
            zone, low = last >> 4, last & 0x0F
            sign_ok = np.isin(zone, (0xC, 0xD, 0xF)) & (low <= 9)
            negative = zone == 0xD
        else:
            place = _ASCII_SIGNED[last]
            low, sign_ok, negative = place % 10, place >= 0, (place >= 10) & (place < 20)
        is_digit = (body >= d0) & (body <= d0 + 9)
        leading = np.cumprod(body == _SPACE[encoding], axis=1).astype(bool)
        valid = sign_ok & (is_digit | leading).all(axis=1)
        digits = np.concatenate([np.where(is_digit, body - d0, 0), low[:, None]], axis=1).astype(np.int64)
        value = digits @ _powers(digits.shape[1])
        value = np.where(negative, -value, value)
        return _to_arrow(value, valid, picture)
    is_digit = (m >= d0) & (m <= d0 + 9)
    leading = np.cumprod(m == _SPACE[encoding], axis=1).astype(bool)
    valid = (is_digit | leading).all(axis=1) & is_digit.any(axis=1)
    digits = np.where(is_digit, m - d0, 0).astype(np.int64)
    return _to_arrow(digits @ _powers(m.shape[1]), valid, picture)


def _packed(m: np.ndarray, picture: Picture) -> pa.Array:
    hi, lo = (m >> 4).astype(np.int64), (m & 0x0F).astype(np.int64)
    nib = np.empty((m.shape[0], 2 * m.shape[1]), dtype=np.int64)
    nib[:, 0::2], nib[:, 1::2] = hi, lo
    digits, sign = nib[:, :-1], nib[:, -1]
    signs = (0xC, 0xD, 0xF) if picture.signed else (0xC, 0xF)
    valid = (digits <= 9).all(axis=1) & np.isin(sign, signs)
    value = np.where(valid[:, None], digits, 0) @ _powers(digits.shape[1])
    value = np.where(sign == 0xD, -value, value)
    return _to_arrow(value, valid, picture)


def _binary(m: np.ndarray, picture: Picture) -> pa.Array:
    w = m.shape[1]
    value = np.zeros(m.shape[0], dtype=np.int64)
    for k in range(w):
        value = (value << 8) | m[:, k].astype(np.int64)
    if picture.signed and w < 8:
        value = np.where(value >= 1 << (8 * w - 1), value - (1 << (8 * w)), value)
    return _to_arrow(value, np.ones(m.shape[0], dtype=bool), picture)


def decode_matrix(m: np.ndarray, spec: FieldSpec, encoding: str) -> pa.Array:
    """Decode one field for every row of a (rows x record_length) byte matrix."""

    def one(offset: int) -> pa.Array:
        part = m[:, offset:offset + spec.length]
        kind = spec.picture.kind
        if kind == "text":
            return _text(part, encoding)
        if kind == "zoned":
            return _zoned(part, spec.picture, encoding)
        if kind == "packed":
            return _packed(part, spec.picture)
        return _binary(part, spec.picture)

    if spec.occurs:
        parts = [one(spec.offset + k * spec.length) for k in range(spec.occurs)]
        n = m.shape[0]
        flat = pa.concat_arrays(parts)
        order = np.arange(n * spec.occurs).reshape(spec.occurs, n).T.reshape(-1)
        values = flat.take(pa.array(order))
        offsets = pa.array(np.arange(0, n * spec.occurs + 1, spec.occurs, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, values)
    return one(spec.offset)


@dataclass(frozen=True)
class GroupSpec:
    """A repeated group: an array of structs. Offsets of its members count from where an occurrence begins."""

    name: str
    offset: int
    length: int
    occurs: int
    members: tuple[FieldSpec | GroupSpec, ...]


def decode_group(m: np.ndarray, spec: GroupSpec, encoding: str) -> pa.Array:
    """Decode all occurrences as the rows of one matrix, then cut the result into lists."""
    if spec.occurs:
        end = spec.offset + spec.occurs * spec.length
        m = np.ascontiguousarray(m[:, spec.offset:end]).reshape(-1, spec.length)
    values = pa.StructArray.from_arrays([decode_any(m, s, encoding) for s in spec.members], names=[s.name for s in spec.members])
    if not spec.occurs:
        return values
    offsets = pa.array(np.arange(0, len(values) + 1, spec.occurs, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, values)


def decode_any(m: np.ndarray, spec: FieldSpec | GroupSpec, encoding: str) -> pa.Array:
    return decode_group(m, spec, encoding) if isinstance(spec, GroupSpec) else decode_matrix(m, spec, encoding)


def _spec(item: Item, name: str, start: int = 0) -> FieldSpec | GroupSpec | None:
    """How to decode an item of bytes that begin at ``start`` of the record; None for a group without columns."""
    if not item.is_group:
        return FieldSpec(name, item.offset - start, item.length, item.picture, item.occurs or 0)
    begin = item.offset if item.occurs else start
    named = [c for c in item.children if c.is_group or not c.is_filler]
    members = tuple(s for c in named if (s := _spec(c, c.column, begin)))
    return GroupSpec(name, item.offset - start, item.length, item.occurs or 0, members) if members else None


def spark_type(spec: FieldSpec | GroupSpec) -> T.DataType:
    if isinstance(spec, GroupSpec):
        t = T.StructType([T.StructField(s.name, spark_type(s)) for s in spec.members])
    else:
        t = spec.picture.spark_type()
    return T.ArrayType(t) if spec.occurs else t


def column_specs(layout: Layout, collapse_root: bool = True) -> list[FieldSpec | GroupSpec]:
    """How to decode each column of a layout, groups as structs.

    Numbers whose bytes can hold more than 18 digits are refused, since those may not fit 64 bits.
    """
    wide = [i.name for i in layout.leaves() if _digits(i) > 18]
    if wide:
        raise ValueError(f"numbers of more than 18 digits: {', '.join(wide)}")
    top = [c for c in layout.root.children if c.is_group or not c.is_filler] if collapse_root else [layout.root]
    return [s for c in top if (s := _spec(c, c.column))]


def _batch_decoder(specs: Sequence[FieldSpec], keep: Sequence[str], bytes_col: str, length: int, encoding: str):
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(bytes_col)
            n = len(raw)
            offsets = np.frombuffer(raw.buffers()[1], dtype=np.int32)[raw.offset:raw.offset + n + 1]
            data = np.frombuffer(raw.buffers()[2], dtype=np.uint8)
            m = data[offsets[0]:offsets[0] + n * length].reshape(n, length)
            cols = [batch.column(k) for k in keep]
            cols += [decode_any(m, s, encoding) for s in specs]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, *[s.name for s in specs]])

    return decode_batches


def _digits(item: Item) -> int:
    """Digits that a number's bytes can hold; for a group the most of any of its items."""
    if item.is_group:
        return max(map(_digits, item.children), default=0)
    return {"zoned": item.length, "packed": 2 * item.length - 1}.get(item.picture.kind, 0)


def _leaf_name(item: Item) -> str:
    return f"__leaf_{item.seq}"


def scan_vectorized(
    full_records: DataFrame,
    layout: Layout,
    *,
    encoding: str = "ebcdic",
    collapse_root: bool = True,
    bytes_col: str = "record_bytes",
    keep: Sequence[str] = (),
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Decode ``layout`` for records that are all full length.

    Leaves and repeated groups are decoded flat in Arrow batches; other groups are
    rebuilt as structs by a native projection afterwards. ``keep`` columns pass through. ``fields``
    restricts the top-level columns, and only their leaves are decoded. Numbers
    with more digits than 64 bits hold are decoded by native expressions.
    """
    ship_package(full_records.sparkSession)
    encoding = encoding.lower()
    wanted = None if fields is None else {f.upper() for f in fields}
    top = [c for c in layout.root.children if not collapse_root or wanted is None or c.column.upper() in wanted]

    def leaves(items: Iterable[Item]) -> Iterator[Item]:
        for item in items:
            if item.is_group and not item.occurs:
                yield from leaves(item.children)
            elif item.is_group or not item.is_filler:
                yield item

    read = list(leaves(top))
    wide = {i.seq for i in read if _digits(i) > 18}
    specs = [s for i in read if i.seq not in wide and (s := _spec(i, _leaf_name(i)))]
    known = {s.name for s in specs}
    native = FieldSource(quote_name(bytes_col), encoding)
    source = full_records.select(*keep, bytes_col)
    if wide:
        keep = [*keep, bytes_col]
    schema = T.StructType(
        [source.schema[k] for k in keep] + [T.StructField(s.name, spark_type(s)) for s in specs]
    )
    flat = source.mapInArrow(_batch_decoder(specs, list(keep), bytes_col, layout.record_length, encoding), schema)

    def build(item: Item) -> str | None:
        if item.seq in wide:
            return item_sql(native, item)
        if not item.is_group or item.occurs:
            return quote_name(_leaf_name(item)) if _leaf_name(item) in known else None
        members = []
        for child in item.children:
            if child.is_filler and not child.is_group:
                continue
            sql = build(child)
            if sql is not None:
                members.append(f"{sql_string(child.column)}, {sql}")
        return "named_struct(" + ", ".join(members) + ")" if members else None

    if collapse_root:
        exprs = []
        for child in top:
            if child.is_filler and not child.is_group:
                continue
            sql = build(child)
            if sql is not None:
                exprs.append(f"{sql} AS {quote_name(child.column)}")
    else:
        exprs = [f"{build(layout.root)} AS {quote_name(layout.root.column)}"]
    passed = [k for k in keep if not wide or k != bytes_col]
    return flat.selectExpr(*[quote_name(k) for k in passed], *exprs)
