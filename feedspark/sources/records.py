"""Scan fixed-length records into typed, nested rows.

The input is any DataFrame with one row per record slice: a binary column of
record bytes plus the file the slice came from. :mod:`feedspark.sources.files`
builds such a frame from raw files; a table of slices works the same way.

The scan is a single projection of native decode expressions, so Catalyst
prunes every field (and struct member) a query does not read, and the scan
stays inside whole-stage code generation.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.functions import decode
from feedspark.layout import Item, Layout

INPUT_FILE_COLUMN = "input_file_name"


def decode_item_sql(src: decode.FieldSource, item: Item, start: int = 0) -> str:
    """SQL for one leaf item of bytes that begin at ``start`` of the record; an ``OCCURS n`` leaf becomes an array of n values."""
    at = item.offset - start
    if item.occurs:
        parts = [
            decode.field_sql(src, at + k * item.length, item.length, item.picture)
            for k in range(item.occurs)
        ]
        return "array(" + ", ".join(parts) + ")"
    return decode.field_sql(src, at, item.length, item.picture)


def item_sql(src: decode.FieldSource, item: Item, start: int = 0) -> str | None:
    """SQL for a leaf or group; a group becomes a struct, or an array of structs when it is repeated.

    Each occurrence is cut from the record first, and its items are decoded from that piece.
    """
    if not item.is_group:
        return decode_item_sql(src, item, start)
    name = f"__occurrence_{item.seq}"
    own = decode.FieldSource(name, src.encoding) if item.occurs else src
    members = []
    for child in item.children:
        if child.is_filler and not child.is_group:
            continue  # padding takes bytes but gives no field
        sql = item_sql(own, child, item.offset if item.occurs else start)
        if sql is not None:
            members.append(f"{decode.sql_string(child.column)}, {sql}")
    if not members:
        return None
    struct = "named_struct(" + ", ".join(members) + ")"
    if not item.occurs:
        return struct
    pieces = ", ".join(f"substring({src.binary}, {item.offset - start + k * item.length + 1}, {item.length})" for k in range(item.occurs))
    return f"transform(array({pieces}), {name} -> {struct})"


def layout_sql(
    src: decode.FieldSource,
    layout: Layout,
    collapse_root: bool = True,
    fields: Iterable[str] | None = None,
) -> list[str]:
    """``<sql> AS <name>`` for every layout column, groups as structs.

    With ``collapse_root`` the root group's children become top-level columns;
    otherwise one struct named after the root holds them.
    """
    if not collapse_root:
        return [f"{item_sql(src, layout.root)} AS {decode.quote_name(layout.root.column)}"]
    wanted = None if fields is None else {f.upper() for f in fields}
    out = []
    for child in layout.root.children:
        if child.is_filler and not child.is_group:
            continue
        if wanted is not None and child.column.upper() not in wanted:
            continue
        sql = item_sql(src, child)
        if sql is not None:
            out.append(f"{sql} AS {decode.quote_name(child.column)}")
    return out


def full_slices(records: DataFrame, length: int, bytes_col: str = "record_bytes") -> DataFrame:
    """Slices of exactly ``length`` bytes."""
    return records.filter(F.octet_length(F.col(bytes_col)) == F.lit(length))


def blanked_slices(records: DataFrame, length: int, bytes_col: str = "record_bytes") -> DataFrame:
    """All slices, those of another length with NULL instead of their bytes."""
    return records.withColumn(bytes_col, F.when(F.octet_length(bytes_col) == length, F.col(bytes_col)))


def files_with_short_slices(
    records: DataFrame,
    length: int,
    bytes_col: str = "record_bytes",
    file_col: str = "file_uri",
) -> DataFrame:
    """Distinct files holding a slice of another length (a truncated tail)."""
    return (
        records.filter(F.octet_length(F.col(bytes_col)) != F.lit(length))
        .select(file_col)
        .distinct()
    )


def complete_files(
    records: DataFrame,
    length: int,
    bytes_col: str = "record_bytes",
    file_col: str = "file_uri",
) -> DataFrame:
    """Slices of files whose every slice is ``length`` bytes long.

    A truncated file fails as a whole. Spark picks the anti join by the number
    of truncated files.
    """
    short = files_with_short_slices(records, length, bytes_col, file_col)
    return records.join(short, on=file_col, how="left_anti")


def scan_records(
    records: DataFrame,
    layout: Layout,
    *,
    encoding: str = "ebcdic",
    collapse_root: bool = True,
    complete_files_only: bool = True,
    bytes_col: str = "record_bytes",
    file_col: str = "file_uri",
    keep: Sequence[str] = (),
    fields: Iterable[str] | None = None,
    engine: str = "native",
    blank_short: bool = False,
) -> DataFrame:
    """Decode record slices with ``layout``.

    Returns one row per full-length record: the columns in ``keep``, every
    layout column (groups as structs; padding leaves omitted; unnamed groups
    named ``FILLER_1``, ``FILLER_2``, ...), and ``input_file_name`` carrying the
    slice's file URI unchanged. With ``complete_files_only`` a file with any
    slice of another length gives no rows. With ``blank_short`` every slice gives a row
    instead, and one of another length has NULL bytes and fields: callers that total
    per file first can leave out truncated files without a second scan. ``fields`` optionally restricts
    the layout columns (Catalyst prunes unread columns anyway).

    ``engine`` picks the decoder: ``native`` Spark expressions, pruned to the
    fields a query reads (best for reports), or ``vectorized`` NumPy over
    Arrow batches (best when every field is needed, as in loads).
    """
    length = layout.record_length
    if blank_short:
        base = blanked_slices(records, length, bytes_col)
    else:
        whole = complete_files(records, length, bytes_col, file_col) if complete_files_only else records
        base = full_slices(whole, length, bytes_col)
    if engine == "vectorized":
        from feedspark.sources.vectorized import scan_vectorized

        out = scan_vectorized(
            base.withColumn(INPUT_FILE_COLUMN, F.col(file_col)),
            layout,
            encoding=encoding,
            collapse_root=collapse_root,
            bytes_col=bytes_col,
            keep=(*keep, INPUT_FILE_COLUMN),
            fields=fields,
        )
        cols = [c for c in out.columns if c != INPUT_FILE_COLUMN] + [INPUT_FILE_COLUMN]
        return out.select(*cols)
    if engine != "native":
        raise ValueError(f"unknown engine {engine!r}")
    # Each field converts only its own bytes, so a query reading a few
    # fields pays for those bytes alone after Catalyst prunes the rest.
    staged = base
    src = decode.FieldSource(decode.quote_name(bytes_col), encoding)
    return staged.selectExpr(
        *[decode.quote_name(k) for k in keep],
        *layout_sql(src, layout, collapse_root, fields),
        f"{decode.quote_name(file_col)} AS {INPUT_FILE_COLUMN}",
    )
