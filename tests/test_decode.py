from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from feedspark.functions import decode
from tests.pyebcdic import packed as py_packed
from tests.pyebcdic import text as py_text
from tests.pyebcdic import zoned as py_zoned

# Byte vectors with their expected decodings (code page 037).
TEXT_VECTORS = [("E4E2C4", "USD"), ("C1F14040", "A1"), ("4040", ""), ("0000", "")]
ZONED_VECTORS = [
    ("F0F0F0F1F2F3F4F0F0F5F6", 12340056),
    ("4040F1F2", 12),
    ("F1F2C1F4", None),
    ("40404040", None),
    ("F1F200F3", None),
]
PACKED_VECTORS = [
    ("001234567C", Decimal("12345.67")),
    ("001234567F", Decimal("12345.67")),
    ("001234567D", Decimal("-12345.67")),
    ("000000000D", Decimal("0.00")),
    ("999999999C", Decimal("9999999.99")),
    ("4040404040", None),
    ("0000000000", None),
    ("00123A567C", None),
]


def _one(spark, hexbytes, col):
    df = spark.createDataFrame([(bytes.fromhex(hexbytes),)], "b binary")
    return df.select(col.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("hexbytes,expected", TEXT_VECTORS)
def test_text_vectors(spark, hexbytes, expected):
    assert _one(spark, hexbytes, decode.text("b", 0, len(hexbytes) // 2)) == expected


@pytest.mark.parametrize("hexbytes,expected", ZONED_VECTORS)
def test_zoned_vectors(spark, hexbytes, expected):
    assert _one(spark, hexbytes, decode.zoned("b", 0, len(hexbytes) // 2, T.LongType())) == expected


def test_zoned_overlay_views(spark):
    raw = "F0F0F0F1F2F3F4F0F0F5F6"
    assert _one(spark, raw, decode.zoned("b", 0, 7, T.IntegerType())) == 1234
    assert _one(spark, raw, decode.zoned("b", 7, 4, T.IntegerType())) == 56
    assert _one(spark, raw, decode.text("b", 0, 7)) == "0001234"
    assert _one(spark, raw, decode.text("b", 7, 4)) == "0056"


@pytest.mark.parametrize("hexbytes,expected", PACKED_VECTORS)
def test_packed_vectors(spark, hexbytes, expected):
    got = _one(spark, hexbytes, decode.packed("b", 0, 5, T.DecimalType(9, 2), scale=2))
    assert got == expected


def test_unsigned_packed_rejects_minus(spark):
    assert _one(spark, "1234567D", decode.packed("b", 0, 4, T.IntegerType(), signed=False)) is None
    assert _one(spark, "1234567F", decode.packed("b", 0, 4, T.IntegerType(), signed=False)) == 1234567


def test_signed_zoned_and_binary(spark):
    # +123.45 and -123.45 as S9(3)V99 display, sign in the last zone.
    assert _one(spark, "F1F2F3F4C5", decode.signed_zoned("b", 0, 5, T.DecimalType(5, 2), 2)) == Decimal("123.45")
    assert _one(spark, "F1F2F3F4D5", decode.signed_zoned("b", 0, 5, T.DecimalType(5, 2), 2)) == Decimal("-123.45")
    assert _one(spark, "4040404040", decode.signed_zoned("b", 0, 5, T.DecimalType(5, 2), 2)) is None
    assert _one(spark, "FFFE", decode.binary("b", 0, 2, T.IntegerType())) == -2
    assert _one(spark, "0102", decode.binary("b", 0, 2, T.IntegerType())) == 258
    assert _one(spark, "FFFE", decode.binary("b", 0, 2, T.IntegerType(), signed=False)) == 65534


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(min_size=6, max_size=6), min_size=1, max_size=40))
def test_random_bytes_match_reference_decoder(spark, rows):
    # Random bytes, with some valid-looking fields mixed in.
    rows = rows + [bytes.fromhex("F0F1F2F3F4F5"), bytes.fromhex("00000012345C"), bytes.fromhex("4040F9F9F9F9")]
    df = spark.createDataFrame([(r,) for r in rows], "b binary")
    got = df.select(
        "b",
        decode.text("b", 0, 6).alias("t"),
        decode.zoned("b", 0, 6, T.LongType()).alias("z"),
        decode.packed("b", 0, 6, T.DecimalType(11, 2), scale=2).alias("p"),
        decode.packed("b", 0, 6, T.LongType(), signed=False).alias("u"),
    ).collect()
    for r in got:
        b = bytes(r["b"])
        assert r["t"] == py_text(b)
        assert r["z"] == py_zoned(b)
        assert r["p"] == py_packed(b, 2)
        assert r["u"] == py_packed(b, 0, signed=False)


def test_vectorized_scan_equals_native_scan(spark, small, odd):
    from feedspark.plans.payables import feed_records, payables_layout
    from feedspark.sources.records import scan_records

    for root in (small, odd):
        layout = payables_layout(spark, root)
        recs = feed_records(spark, root)
        native = scan_records(recs, layout, keep=("file_uri", "record_index"), engine="native")
        vector = scan_records(recs, layout, keep=("file_uri", "record_index"), engine="vectorized")
        assert native.schema == vector.schema
        assert native.exceptAll(vector).count() == 0
        assert vector.exceptAll(native).count() == 0
