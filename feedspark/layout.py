"""Record layouts (copybooks) as data.

A layout is a tree of items: groups, which hold other items, and leaves,
which carry a picture clause. Layouts are read from a table with one row per
item (see :func:`load_layout`), so a new feed only needs new layout rows.

Only the clauses fixed-length feeds use are modelled: text ``X``, display
digits ``9`` with an optional sign ``S`` and implied point ``V``, packed
decimal ``COMP-3``, big-endian binary ``COMP``, ``REDEFINES`` and a fixed
``OCCURS`` count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Picture:
    """A parsed picture clause.

    kind is ``text``, ``zoned`` (one digit per byte), ``packed`` (two digits
    per byte plus a sign nibble) or ``binary`` (big-endian two's complement).
    """

    kind: str
    digits: int
    scale: int = 0
    signed: bool = False

    def spark_type(self) -> T.DataType:
        if self.kind == "text":
            return T.StringType()
        if self.scale > 0:
            return T.DecimalType(self.digits, self.scale)
        if self.digits <= 9:
            return T.IntegerType()
        if self.digits <= 18:
            return T.LongType()
        return T.DecimalType(self.digits, 0)

    def byte_width(self) -> int:
        """Bytes the picture takes, by COBOL convention."""
        if self.kind in ("text", "zoned"):
            return self.digits
        if self.kind == "packed":
            return self.digits // 2 + 1
        if self.digits <= 4:
            return 2
        if self.digits <= 9:
            return 4
        return 8


_REPEAT = re.compile(r"([X9])\((\d+)\)|([X9])")


def _count(body: str, symbol: str) -> int:
    total = 0
    for m in _REPEAT.finditer(body):
        if m.group(1) == symbol:
            total += int(m.group(2))
        elif m.group(3) == symbol:
            total += 1
    return total


def parse_picture(picture: str) -> Picture:
    """Parse a picture clause such as ``X(4)``, ``S9(7)V99 COMP-3`` or ``S9(3) COMP``."""
    text = " ".join(picture.upper().split())
    usage = ""
    for name in ("COMP-3", "COMP-4", "COMP", "BINARY", "PACKED-DECIMAL"):
        if text.endswith(" " + name) or text.endswith("." + name):
            usage = name
            text = text[: -len(name)].strip()
            break
    text = text.rstrip(".")
    if text.startswith("X"):
        n = _count(text, "X")
        if n <= 0 or _REPEAT.sub("", text):
            raise ValueError(f"unsupported picture: {picture!r}")
        return Picture("text", n)
    signed = text.startswith("S")
    body = text[1:] if signed else text
    int_part, _, frac_part = body.partition("V")
    for part in (int_part, frac_part):
        if _REPEAT.sub("", part):
            raise ValueError(f"unsupported picture: {picture!r}")
    whole = _count(int_part, "9")
    scale = _count(frac_part, "9")
    if whole + scale <= 0:
        raise ValueError(f"unsupported picture: {picture!r}")
    if usage in ("COMP-3", "PACKED-DECIMAL"):
        kind = "packed"
    elif usage in ("COMP", "COMP-4", "BINARY"):
        kind = "binary"
    else:
        kind = "zoned"
    return Picture(kind, whole + scale, scale, signed)


def column_name(item_name: str) -> str:
    """Layout item names become column names with hyphens as underscores."""
    return item_name.replace("-", "_")


@dataclass
class Item:
    seq: int
    level: int
    name: str
    parent_seq: Optional[int]
    offset: int
    length: int
    picture: Optional[Picture]
    picture_text: Optional[str]
    redefines: Optional[str]
    occurs: Optional[int]
    children: list["Item"] = field(default_factory=list)
    column: str = ""

    @property
    def is_group(self) -> bool:
        return self.picture is None

    @property
    def is_filler(self) -> bool:
        return self.name.upper() == "FILLER"


@dataclass
class Layout:
    """A record layout: a root group and its items in declaration order."""

    name: str
    root: Item
    items: list[Item]

    @property
    def record_length(self) -> int:
        return self.root.length

    def leaves(self, include_fillers: bool = False) -> list[Item]:
        return [
            i
            for i in self.items
            if not i.is_group and (include_fillers or not i.is_filler)
        ]

    def find(self, column: str) -> Item:
        """The item whose column name (case ignored) is ``column``."""
        key = column.upper()
        for item in self.items:
            if item.column.upper() == key:
                return item
        raise KeyError(column)

    def path_of(self, item: Item, collapse_root: bool = True) -> str:
        """Dotted column path of an item in the scan output."""
        by_seq = {i.seq: i for i in self.items}
        names = []
        cur = item
        while cur is not None and cur is not self.root:
            names.append(cur.column)
            cur = by_seq.get(cur.parent_seq) if cur.parent_seq is not None else None
        if not collapse_root:
            names.append(self.root.column)
        return ".".join(reversed(names))

    def column_paths(self, collapse_root: bool = True) -> list[str]:
        """Every column and dotted struct path of the scan output."""
        out: list[str] = []

        def walk(item: Item, prefix: str) -> None:
            for child in item.children:
                if child.is_filler and not child.is_group:
                    continue
                path = f"{prefix}{child.column}"
                out.append(path)
                if child.is_group:
                    walk(child, path + ".")

        if collapse_root:
            walk(self.root, "")
        else:
            out.append(self.root.column)
            walk(self.root, self.root.column + ".")
        return out


def build_layout(name: str, rows: list[dict]) -> Layout:
    """Build a layout from item rows (dicts with the layout table's columns)."""
    rows = sorted(rows, key=lambda r: r["field_seq"])
    items: dict[int, Item] = {}
    ordered: list[Item] = []
    for r in rows:
        pic_text = r.get("picture")
        item = Item(
            seq=int(r["field_seq"]),
            level=int(r["level"]),
            name=r["field_name"],
            parent_seq=None if r.get("parent_seq") is None else int(r["parent_seq"]),
            offset=int(r["byte_offset"]),
            length=int(r["byte_length"]),
            picture=parse_picture(pic_text) if pic_text else None,
            picture_text=pic_text,
            redefines=r.get("redefines"),
            occurs=None if r.get("occurs") is None else int(r["occurs"]),
        )
        items[item.seq] = item
        ordered.append(item)
    # A missing parent follows COBOL nesting: the nearest earlier item of a
    # lower level number encloses this one.
    min_level = min(i.level for i in ordered)
    roots = [i for i in ordered if i.level == min_level][:1]
    if not roots:
        raise ValueError(f"layout {name} has no items")
    stack: list[Item] = []
    for item in ordered:
        while stack and stack[-1].level >= item.level:
            stack.pop()
        if item is not roots[0] and (item.parent_seq is None or item.parent_seq not in items):
            item.parent_seq = stack[-1].seq if stack else roots[0].seq
        stack.append(item)
    roots[0].parent_seq = None
    filler_groups = 0
    for item in ordered:
        if item.is_filler and item.is_group:
            filler_groups += 1
            item.column = f"FILLER_{filler_groups}"
        else:
            item.column = column_name(item.name)
        if item.parent_seq is not None:
            items[item.parent_seq].children.append(item)
    # A group with no items under it is alphanumeric, as in COBOL.
    for item in ordered:
        if item.picture is None and not item.children and item is not roots[0]:
            item.picture = Picture("text", item.length)
    return Layout(name, roots[0], ordered)


def declare_layout(name: str, declarations: list[tuple]) -> Layout:
    """A layout from ``(level, item name, picture)``, the way a record description lists its items.

    A fourth value repeats the item, and a fifth names the earlier item whose bytes it
    overlays. Groups have no picture. Offsets and lengths follow from the pictures.
    """
    rows, ends, open_groups = [], {}, []

    def close(level: int) -> None:
        while open_groups and open_groups[-1]["level"] >= level:
            group = open_groups.pop()
            group["byte_length"] = ends[group["field_seq"]] - group["byte_offset"]
            settle(group)

    def settle(row: dict) -> None:
        """Let the enclosing group reach to the end of an item."""
        if open_groups:
            end = row["byte_offset"] + row["byte_length"] * (row["occurs"] or 1)
            parent = open_groups[-1]["field_seq"]
            ends[parent] = max(ends[parent], end)
            if not row["redefines"]:
                open_groups[-1]["next"] = end

    for seq, (level, item, picture, *rest) in enumerate(declarations):
        occurs, redefines = (*rest, None, None)[:2]
        close(level)
        at = open_groups[-1]["next"] if open_groups else 0
        if redefines:
            at = next(r["byte_offset"] for r in reversed(rows) if r["field_name"] == redefines)
        row = {"field_seq": seq, "level": level, "field_name": item, "byte_offset": at, "picture": picture, "occurs": occurs, "redefines": redefines}
        row["parent_seq"] = open_groups[-1]["field_seq"] if open_groups else None
        rows.append(row)
        if picture:
            row["byte_length"] = parse_picture(picture).byte_width()
            settle(row)
        else:
            ends[seq] = row["next"] = at
            open_groups.append(row)
    close(0)
    return build_layout(name, rows)


def load_layout(layouts: DataFrame, name: str) -> Layout:
    """Load one layout from a layout table.

    A layout is configuration with one row per declared item (tens to a few
    hundred rows), so its rows are brought to the driver to build the schema,
    exactly as a copybook file would be read.
    """
    rows = [
        r.asDict()
        for r in layouts.filter(layouts.layout_name == name).collect()
    ]
    if not rows:
        raise KeyError(f"no layout named {name!r}")
    return build_layout(name, rows)


def read_layout(spark: SparkSession, root: str, name: str) -> Layout:
    """Load layout ``name`` from ``<root>/record_layouts.parquet``."""
    from feedspark.session import read_table

    return load_layout(read_table(spark, root, "record_layouts"), name)
