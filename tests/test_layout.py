import pytest
from pyspark.sql import types as T

from feedspark.layout import Picture, parse_picture
from feedspark.plans.payables import payables_layout


@pytest.mark.parametrize(
    "text,expected",
    [
        ("X(4)", Picture("text", 4)),
        ("XX", Picture("text", 2)),
        ("9(11)", Picture("zoned", 11)),
        ("99", Picture("zoned", 2)),
        ("S9(7)V99 COMP-3", Picture("packed", 9, 2, True)),
        ("S9V99 COMP-3", Picture("packed", 3, 2, True)),
        ("9(7) COMP-3", Picture("packed", 7, 0, False)),
        ("S9(3) COMP", Picture("binary", 3, 0, True)),
        ("S9(9)V99", Picture("zoned", 11, 2, True)),
    ],
)
def test_parse_picture(text, expected):
    assert parse_picture(text) == expected


def test_picture_types_and_widths():
    assert parse_picture("9(11)").spark_type() == T.LongType()
    assert parse_picture("9(9)").spark_type() == T.IntegerType()
    assert parse_picture("S9(9)V99 COMP-3").spark_type() == T.DecimalType(11, 2)
    assert parse_picture("S9(9)V99 COMP-3").byte_width() == 6
    assert parse_picture("S9(3) COMP").byte_width() == 2
    with pytest.raises(ValueError):
        parse_picture("A(3)")


def test_payables_layout_shape(spark, small):
    layout = payables_layout(spark, small)
    assert layout.record_length == 150
    assert len(layout.leaves()) == 83
    assert sum(1 for i in layout.items if i.redefines) == 24
    paths = layout.column_paths()
    assert "FILLER_1" in paths and "FILLER_1.AP_REPORT_CODE" in paths
    assert "FILLER" not in paths
    assert "AP_INVOICE_ARG.AP_INV_ARG_LOC_SEQ_GRP.AP_INV_ARG_LOCATION" in paths
