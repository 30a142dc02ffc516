"""Layouts with repeated groups, on records that the test makes up."""

import random
from decimal import Decimal

import pytest

from feedspark.layout import declare_layout
from feedspark.sources.records import scan_records

ORDERS = [
    (1, "ORDER", None),
    (3, "ORD-KEY", "S9(5) COMP-3"),
    (3, "ORD-LINE", None, 3),
    (5, "LIN-NO", "9(2)"),
    (5, "FILLER", "X(1)"),
    (5, "FIGURE", None, 2),
    (7, "FIG-CODE", "X"),
    (7, "FIG-VALUE", "S9(3)V99 COMP-3"),
    (5, "LIN-TEXT", "X(2)", 2),
    (3, "TAIL", "X(4)"),
    (3, "TAIL-PARTS", None, None, "TAIL"),
    (5, "TAIL-PART", "9(2)", 2),
]


def packed(value, size):
    digits = f"{abs(value):0{2 * size - 1}d}" + ("D" if value < 0 else "C")
    return bytes.fromhex(digits)


def made_record(rng, key):
    """One record's bytes and the values a scan must give."""
    lines, data = [], packed(key, 3)
    for _ in range(3):
        number, figures, texts = rng.randrange(100), [], [rng.choice(["ab", "z", ""]) for _ in range(2)]
        data += f"{number:02d}".encode("cp037") + b"\x00"
        for _ in range(2):
            code, cents = rng.choice("QP"), rng.choice([None, rng.randrange(-99999, 99999)])
            data += code.encode("cp037") + (b"\x40" * 3 if cents is None else packed(cents, 3))
            figures.append((code, None if cents is None else Decimal(cents).scaleb(-2)))
        data += "".join(f"{t:2}" for t in texts).encode("cp037")
        lines.append((number, figures, texts))
    tail = rng.choice(["1234", "x 07"])
    data += tail.encode("cp037")
    return data, (key, lines, tail, [int(t) if t.isdigit() else None for t in (tail[:2], tail[2:])])


@pytest.mark.parametrize("engine", ["native", "vectorized"])
def test_groups_within_groups_are_decoded(spark, engine):
    layout = declare_layout("ORDERS", ORDERS)
    assert layout.record_length == 3 + 3 * (3 + 2 * 4 + 2 * 2) + 4
    rng = random.Random(9)
    made = [made_record(rng, key - 20) for key in range(40)]
    records = spark.createDataFrame([("f.bin", i, data) for i, (data, _) in enumerate(made)], "file_uri string, record_index long, record_bytes binary")
    for collapse in (True, False):
        rows = scan_records(records, layout, keep=("record_index",), engine=engine, collapse_root=collapse).orderBy("record_index").collect()
        got = []
        for row in rows:
            r = row if collapse else row.ORDER
            lines = [(n.LIN_NO, [(f.FIG_CODE, f.FIG_VALUE) for f in n.FIGURE], n.LIN_TEXT) for n in r.ORD_LINE]
            got.append((r.ORD_KEY, lines, r.TAIL, r.TAIL_PARTS.TAIL_PART))
        assert got == [values for _, values in made]


def test_numbers_of_many_digits_in_repeated_groups(spark):
    layout = declare_layout("WIDE", [(1, "R", None), (2, "G", None, 2), (3, "N", "S9(21) COMP-3"), (3, "T", "X")])
    record = packed(10**20, 11) + b"\xc1" + packed(-5, 11) + b"\xc2"
    records = spark.createDataFrame([("f", 0, record)], "file_uri string, record_index long, record_bytes binary")
    for engine in ("native", "vectorized"):
        row = scan_records(records, layout, engine=engine).first()
        assert [(int(g.N), g.T) for g in row.G] == [(10**20, "A"), (-5, "B")]


def test_declared_layout_equals_the_stored_one(spark, small):
    """Offsets that follow from the pictures are those of the layout table."""
    from feedspark.layout import load_layout

    stored = load_layout(spark.read.parquet(f"{small}/record_layouts.parquet"), "AP150")
    declared = declare_layout("AP150", [(i.level, i.name, i.picture_text, i.occurs, i.redefines) for i in stored.items])
    assert [(i.column, i.offset, i.length) for i in declared.items] == [(i.column, i.offset, i.length) for i in stored.items]
