"""Decoders for fields of fixed-length records, as native Spark expressions.

Decoders are generated as Spark SQL text, so a whole record layout becomes one
``selectExpr`` (building hundreds of Column objects one remote call at a time
would cost seconds per query). The ``Column`` functions at the bottom wrap the
same SQL for use on any binary column.

Decoding rules:

* text: code page 037 (or ASCII), bytes below the blank read as spaces, blanks
  trimmed at both ends; never NULL.
* zoned digits: one digit per byte (F0-F9 in EBCDIC), leading blanks allowed;
  anything else, or an all-blank field, gives NULL.
* signed zoned: as zoned, with the sign in the zone of the last byte
  (C or F positive, D negative).
* packed (COMP-3): two digit nibbles per byte, the last low nibble a sign
  (C, F positive, D negative; unsigned pictures take C or F).
* binary (COMP): big-endian two's complement (or unsigned).

Malformed numbers give NULL, never an error, because overlaid views make the
same bytes valid in one view and garbage in another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.layout import Picture

# Code page 037: the character each byte value stands for, taken from
# Python's own codec table. Byte 0 is left out of the digit map because
# Spark's translate deletes characters mapped to U+0000.
_CP037 = bytes(range(256)).decode("cp037")
_LATIN1_1_255 = "".join(chr(b) for b in range(1, 256))
_LATIN1_0_255 = "".join(chr(b) for b in range(256))
_EBCDIC_DIGITS_TO = _CP037[1:]
_EBCDIC_TEXT_TO = "".join(" " if b < 0x40 else _CP037[b] for b in range(256))
_ASCII_TEXT_TO = "".join(" " if b < 0x20 else chr(b) for b in range(256))


def sql_string(value: str) -> str:
    """A Spark SQL string literal; anything but letters and digits as \\uXXXX."""
    out = []
    for ch in value:
        if ch.isascii() and (ch.isalnum() or ch in " -_.:/"):
            out.append(ch)
        else:
            out.append("\\u%04x" % ord(ch))
    return "'" + "".join(out) + "'"


def quote_name(name: str) -> str:
    """Backquoted identifier (dotted paths are quoted per part)."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


_TEXT_MAP = {
    "ebcdic": (sql_string(_LATIN1_0_255), sql_string(_EBCDIC_TEXT_TO)),
    "ascii": (sql_string(_LATIN1_0_255), sql_string(_ASCII_TEXT_TO)),
}
_DIGIT_MAP = {
    "ebcdic": (sql_string(_LATIN1_1_255), sql_string(_EBCDIC_DIGITS_TO)),
}


# Last characters of signed ASCII digits: +0 to +9, -0 to -9, then plain digits, which mean plus.
ASCII_SIGNED_DIGITS = "{ABCDEFGHI}JKLMNOPQR0123456789"


def _enc(encoding: str) -> str:
    e = encoding.lower()
    if e not in ("ebcdic", "ascii"):
        raise ValueError(f"unsupported encoding {encoding!r}")
    return e


def text_chars_sql(binary_sql: str, encoding: str = "ebcdic") -> str:
    """Bytes as text characters, control bytes as spaces (not trimmed)."""
    src, dst = _TEXT_MAP[_enc(encoding)]
    return f"translate(decode({binary_sql}, 'ISO-8859-1'), {src}, {dst})"


def digit_chars_sql(binary_sql: str, encoding: str = "ebcdic") -> str:
    """Bytes as display characters: digits become 0-9 and the blank a space."""
    latin = f"decode({binary_sql}, 'ISO-8859-1')"
    if _enc(encoding) == "ascii":
        return latin
    src, dst = _DIGIT_MAP["ebcdic"]
    return f"translate({latin}, {src}, {dst})"


@dataclass(frozen=True)
class FieldSource:
    """Slices cut from a binary column and converted one field at a time."""

    binary: str
    encoding: str = "ebcdic"

    def _raw(self, offset: int, length: int) -> str:
        return f"substring({self.binary}, {offset + 1}, {length})"

    def text(self, offset, length):
        return text_chars_sql(self._raw(offset, length), self.encoding)

    def digits(self, offset, length):
        return digit_chars_sql(self._raw(offset, length), self.encoding)

    def hex(self, offset, length):
        return f"hex({self._raw(offset, length)})"


def _type_sql(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _all_digits(s: str) -> str:
    return f"(length({s}) > 0 AND translate({s}, '0123456789', '') = '')"


def _number_sql(digits: str, negative: str | None, scale: int, dtype: T.DataType) -> str:
    """Exact number from a validated digit string, with ``scale`` implied decimals."""
    t = _type_sql(dtype)
    if scale > 0:
        padded = f"lpad({digits}, greatest(length({digits}), {scale + 1}), '0')"
        value = (
            f"try_cast(concat(substring({padded}, 1, length({padded}) - {scale}), '.', "
            f"substring({padded}, -{scale}, {scale})) AS {t})"
        )
    elif isinstance(dtype, T.DecimalType):
        value = f"try_cast({digits} AS {t})"
    elif isinstance(dtype, T.LongType):
        value = f"try_cast({digits} AS BIGINT)"
    else:
        value = f"try_cast(try_cast({digits} AS BIGINT) AS {t})"
    if negative is not None:
        value = f"CASE WHEN {negative} THEN -({value}) ELSE {value} END"
    return value


def text_sql(src: FieldSource, offset: int, length: int) -> str:
    return f"trim({src.text(offset, length)})"


def zoned_sql(src: FieldSource, offset: int, length: int, dtype: T.DataType, scale: int = 0) -> str:
    chars = f"ltrim({src.digits(offset, length)})"
    return f"CASE WHEN {_all_digits(chars)} THEN {_number_sql(chars, None, scale, dtype)} END"


def signed_zoned_sql(
    src: FieldSource, offset: int, length: int, dtype: T.DataType, scale: int = 0
) -> str:
    head = f"ltrim({src.digits(offset, length - 1)})" if length > 1 else "''"
    if src.encoding.lower() == "ascii":
        place = f"instr('{ASCII_SIGNED_DIGITS}', {src.digits(offset + length - 1, 1)})"
        digit, signed = f"CAST(({place} - 1) % 10 AS STRING)", f"{place} > 0"
        negative = f"{place} BETWEEN 11 AND 20"
    else:
        last = src.hex(offset + length - 1, 1)
        digit, zone = f"substring({last}, 2, 1)", f"substring({last}, 1, 1)"
        signed = f"{zone} IN ('C', 'D', 'F') AND {digit} BETWEEN '0' AND '9'"
        negative = f"{zone} = 'D'"
    digits = f"concat({head}, {digit})"
    valid = f"({signed} AND translate({head}, '0123456789', '') = '')"
    return f"CASE WHEN {valid} THEN {_number_sql(digits, negative, scale, dtype)} END"


def packed_sql(
    src: FieldSource, offset: int, length: int, dtype: T.DataType, scale: int = 0, signed: bool = True
) -> str:
    h = src.hex(offset, length)
    digits = f"substring({h}, 1, {2 * length - 1})"
    sign = f"substring({h}, {2 * length}, 1)"
    signs = "('C', 'D', 'F')" if signed else "('C', 'F')"
    valid = f"({sign} IN {signs} AND translate({digits}, '0123456789', '') = '')"
    negative = f"{sign} = 'D'" if signed else None
    return f"CASE WHEN {valid} THEN {_number_sql(digits, negative, scale, dtype)} END"


def binary_sql(
    src: FieldSource, offset: int, length: int, dtype: T.DataType, scale: int = 0, signed: bool = True
) -> str:
    h = src.hex(offset, length)
    unsigned = f"CAST(conv({h}, 16, 10) AS DECIMAL(38, 0))"
    if signed:
        value = (
            f"CASE WHEN substring({h}, 1, 1) >= '8' "
            f"THEN {unsigned} - CAST({2 ** (8 * length)} AS DECIMAL(38, 0)) ELSE {unsigned} END"
        )
    else:
        value = unsigned
    if scale > 0:
        value = f"({value}) / CAST({10 ** scale} AS DECIMAL(38, 0))"
    return f"CASE WHEN length({h}) = {2 * length} THEN try_cast({value} AS {_type_sql(dtype)}) END"


def field_sql(src: FieldSource, offset: int, length: int, picture: Picture) -> str:
    """SQL decoding one field according to its picture."""
    dtype = picture.spark_type()
    if picture.kind == "text":
        return text_sql(src, offset, length)
    if picture.kind == "zoned":
        if picture.signed:
            return signed_zoned_sql(src, offset, length, dtype, picture.scale)
        return zoned_sql(src, offset, length, dtype, picture.scale)
    if picture.kind == "packed":
        return packed_sql(src, offset, length, dtype, picture.scale, picture.signed)
    if picture.kind == "binary":
        return binary_sql(src, offset, length, dtype, picture.scale, picture.signed)
    raise ValueError(f"unknown picture kind {picture.kind}")


# Column API over any binary column (by name).


def _src(binary_col: str, encoding: str = "ebcdic") -> FieldSource:
    return FieldSource(quote_name(binary_col), encoding)


def text(binary_col: str, offset: int, length: int, encoding: str = "ebcdic") -> Column:
    """Text field: decoded, control bytes as spaces, blanks trimmed; never NULL."""
    return F.expr(text_sql(_src(binary_col, encoding), offset, length))


def zoned(
    binary_col: str, offset: int, length: int, dtype: T.DataType = T.LongType(),
    scale: int = 0, encoding: str = "ebcdic",
) -> Column:
    """Unsigned display digits; leading blanks skipped, anything else NULL."""
    return F.expr(zoned_sql(_src(binary_col, encoding), offset, length, dtype, scale))


def signed_zoned(
    binary_col: str, offset: int, length: int, dtype: T.DataType = T.LongType(),
    scale: int = 0, encoding: str = "ebcdic",
) -> Column:
    """Display digits with the sign in the last one: its zone in EBCDIC (C/F plus, D minus), its character in ASCII."""
    return F.expr(signed_zoned_sql(_src(binary_col, encoding), offset, length, dtype, scale))


def packed(
    binary_col: str, offset: int, length: int, dtype: T.DataType = T.LongType(),
    scale: int = 0, signed: bool = True,
) -> Column:
    """Packed decimal (COMP-3); malformed nibbles or sign give NULL."""
    return F.expr(packed_sql(_src(binary_col), offset, length, dtype, scale, signed))


def binary(
    binary_col: str, offset: int, length: int, dtype: T.DataType = T.LongType(),
    scale: int = 0, signed: bool = True,
) -> Column:
    """Big-endian binary integer (COMP), two's complement when signed."""
    return F.expr(binary_sql(_src(binary_col), offset, length, dtype, scale, signed))


def field(binary_col: str, offset: int, length: int, picture: Picture, encoding: str = "ebcdic") -> Column:
    """Decode one field of ``binary_col`` according to its picture."""
    return F.expr(field_sql(_src(binary_col, encoding), offset, length, picture))
