"""Declarative column rules.

A rule names a source column (or dotted struct path), a target column and a
comma-separated list of steps:

``renameColumn``        rename a top-level column in place and always cast it
``extractNested``       copy a dotted path to a top-level column (parent kept)
``addColumn``           add a typed NULL, a batch parameter, or a constant
``drop``                drop the top-level column named ``src``
``uuid``                a random version-4 UUID string per row
``dateTime``            the run's start time
``fileArrivalDateTime`` arrival instant from the transfer time in the file name

:func:`apply_rules` turns a whole rule set into one ``select``: rules run in
declaration order, except that rules containing ``drop`` run after all the
others. Each rule kind reads ``datatype`` differently (see ``*_TYPES``).
"""

from __future__ import annotations

import logging
from collections import OrderedDict
from dataclasses import dataclass
from typing import Mapping, Optional, Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.functions.decode import quote_name, sql_string
from feedspark.functions.paths import arrival_instant

log = logging.getLogger(__name__)

STEPS = (
    "renameColumn",
    "extractNested",
    "addColumn",
    "drop",
    "uuid",
    "dateTime",
    "fileArrivalDateTime",
)

SUPPORTED_TYPE_NAMES = ("IntegerType", "LongType", "DoubleType", "StringType", "TimestampType")

# Requested type name -> output type, per rule kind. Unknown names give string.
RENAME_TYPES = {
    "IntegerType": T.IntegerType(),
    "LongType": T.LongType(),
    "DoubleType": T.DoubleType(),
}
EXTRACT_TYPES = {
    "IntegerType": T.IntegerType(),
    "DoubleType": T.DoubleType(),
}
ADD_TYPES = {
    "IntegerType": T.IntegerType(),
    "DoubleType": T.DoubleType(),
    "TimestampType": T.TimestampType(),
}

INPUT_FILE_COLUMN = "input_file_name"
_HELPER_PREFIX = "__rule_"


class SqlExpr(str):
    """A parameter value given as a Spark SQL expression over the input rows."""


ParamValue = Union[str, int, float, SqlExpr, None]


@dataclass(frozen=True)
class Rule:
    """One column rule."""

    target: Optional[str]
    transform: str
    src: Optional[str] = None
    datatype: Optional[Union[str, T.DataType]] = None
    default_value: Optional[str] = None
    is_default_null: bool = False
    read_from_config: bool = False
    config_key: Optional[str] = None
    name: str = ""
    seq: int = 0

    @property
    def steps(self) -> list[str]:
        return [s.strip() for s in self.transform.split(",") if s.strip()]

    @property
    def has_drop(self) -> bool:
        return "drop" in self.steps


def rules_from_table(table: DataFrame) -> list[Rule]:
    """Rules from a rule table (one row per rule, ordered by ``rule_seq``).

    A rule set is configuration (about a hundred rows), so it is read to the
    driver like any job configuration.
    """
    rows = table.orderBy("rule_seq").collect()
    return [
        Rule(
            target=r["target"],
            transform=r["transform"],
            src=r["src"],
            datatype=r["datatype"],
            default_value=r["default_value"],
            is_default_null=bool(r["is_default_null"]),
            read_from_config=bool(r["read_from_config"]),
            config_key=r["config_key"],
            name=r["rule_name"],
            seq=int(r["rule_seq"]),
        )
        for r in rows
    ]


def execution_order(rules: Sequence[Rule]) -> list[Rule]:
    """Declaration order, with rules that contain ``drop`` moved last (stable)."""
    return [r for r in rules if not r.has_drop] + [r for r in rules if r.has_drop]


def convert_sql(sql: str, source: T.DataType, target: T.DataType) -> str:
    """Cast that never fails: values that do not fit or convert become NULL.

    Text goes to integers through a decimal, so ``'12.7'`` gives 12; decimals
    truncate toward zero when cast to integers.
    """
    if source == target:
        return sql
    t = target.simpleString()
    if isinstance(source, T.StringType) and isinstance(
        target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    ):
        return f"try_cast(try_cast({sql} AS DECIMAL(38, 10)) AS {t})"
    return f"try_cast({sql} AS {t})"


def convert(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """:func:`convert_sql` for a Column."""
    if source == target:
        return col
    if isinstance(source, T.StringType) and isinstance(
        target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    ):
        return col.try_cast(T.DecimalType(38, 10)).try_cast(target)
    return col.try_cast(target)


def _type_for(datatype, table: dict, default: T.DataType) -> T.DataType:
    if isinstance(datatype, T.DataType):
        return datatype
    if datatype is None:
        return default
    return table.get(datatype.strip(), T.StringType())


class _Columns:
    """Ordered, case-insensitive map of output columns: name -> (SQL, type)."""

    def __init__(self, df: DataFrame):
        self.cols: "OrderedDict[str, tuple[str, str, T.DataType]]" = OrderedDict()
        for f in df.schema.fields:
            if f.name.startswith(_HELPER_PREFIX):
                continue
            self.cols[f.name.lower()] = (f.name, quote_name(f.name), f.dataType)

    def get(self, name: str):
        return self.cols.get(name.lower())

    def put(self, name: str, sql: str, dtype: T.DataType) -> None:
        self.cols[name.lower()] = (name, sql, dtype)

    def rename(self, old: str, new: str, sql: str, dtype: T.DataType) -> None:
        key = old.lower()
        items = []
        for k, v in self.cols.items():
            if k == key:
                items.append((new.lower(), (new, sql, dtype)))
            elif k != new.lower():
                items.append((k, v))
        self.cols = OrderedDict(items)

    def drop(self, name: str) -> None:
        self.cols.pop(name.lower(), None)

    def resolve(self, path: str) -> tuple[str, T.DataType]:
        parts = path.split(".")
        entry = self.get(parts[0])
        if entry is None:
            raise KeyError(f"no column {parts[0]!r} for path {path!r}")
        _, sql, dtype = entry
        for part in parts[1:]:
            if not isinstance(dtype, T.StructType):
                raise KeyError(f"{path!r}: {part!r} is not inside a struct")
            match = [f for f in dtype.fields if f.name.lower() == part.lower()]
            if not match:
                raise KeyError(f"no field {part!r} in path {path!r}")
            sql = f"({sql}).{quote_name(match[0].name)}"
            dtype = match[0].dataType
        return sql, dtype

    def select(self) -> list[str]:
        return [f"{sql} AS {quote_name(name)}" for name, sql, _ in self.cols.values()]


def _literal(value) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return sql_string(str(value))


def _param_sql(params: Mapping[str, ParamValue], key: Optional[str]) -> str:
    if key is None or key not in params:
        raise KeyError(f"rule parameter {key!r} is not set")
    value = params[key]
    if isinstance(value, SqlExpr):
        return f"CAST(({value}) AS STRING)"
    return _literal(value)


_ARRIVAL = _HELPER_PREFIX + "arrival"


_NEEDS = {
    "renameColumn": ("src", "target"),
    "extractNested": ("src", "target"),
    "addColumn": ("target",),
    "uuid": ("target",),
    "dateTime": ("target",),
    "fileArrivalDateTime": ("target",),
}


def _apply_step(cols: _Columns, rule: Rule, step: str, params: Mapping[str, ParamValue]) -> None:
    missing = [f for f in _NEEDS.get(step, ()) if not getattr(rule, f)]
    if missing:
        log.warning("rule %r: step %r skipped, no %s", rule.name, step, " or ".join(missing))
        return
    if step == "renameColumn":
        entry = cols.get(rule.src)
        if entry is None:
            raise KeyError(f"rule {rule.name!r}: no column {rule.src!r} to rename")
        _, sql, dtype = entry
        target_type = _type_for(rule.datatype, RENAME_TYPES, T.StringType())
        cols.rename(rule.src, rule.target, convert_sql(sql, dtype, target_type), target_type)
    elif step == "extractNested":
        sql, dtype = cols.resolve(rule.src)
        target_type = _type_for(rule.datatype, EXTRACT_TYPES, dtype)
        cols.put(rule.target, convert_sql(sql, dtype, target_type), target_type)
    elif step == "addColumn":
        target_type = _type_for(rule.datatype, ADD_TYPES, T.StringType())
        if rule.is_default_null:
            cols.put(rule.target, f"CAST(NULL AS {target_type.simpleString()})", target_type)
        elif rule.read_from_config:
            value = _param_sql(params, rule.config_key)
            cols.put(rule.target, convert_sql(value, T.StringType(), target_type), target_type)
        else:
            text = "" if rule.default_value is None else rule.default_value
            cols.put(rule.target, convert_sql(_literal(text), T.StringType(), target_type), target_type)
    elif step == "drop":
        if rule.src and "." not in rule.src:
            cols.drop(rule.src)
    elif step == "uuid":
        # A separate uuid() call per target, so the columns are independent.
        cols.put(rule.target, "uuid()", T.StringType())
    elif step == "dateTime":
        cols.put(rule.target, "current_timestamp()", T.TimestampType())
    elif step == "fileArrivalDateTime":
        if cols.get(INPUT_FILE_COLUMN) is None:
            raise KeyError(f"rule {rule.name!r} needs the {INPUT_FILE_COLUMN} column")
        cols.put(rule.target, quote_name(_ARRIVAL), T.TimestampType())
    else:
        log.warning("rule %r: unknown step %r skipped", rule.name, step)


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    params: Optional[Mapping[str, ParamValue]] = None,
    arrival_zone: str = "America/Chicago",
) -> DataFrame:
    """Apply a rule set to ``df`` as one projection.

    ``params`` maps parameter names to constants or to :class:`SqlExpr`
    expressions over the input rows (so one projection serves many batches,
    each row carrying its own values). Columns that no rule names pass through.
    """
    params = params or {}
    cols = _Columns(df)
    ordered = execution_order(rules)
    needs_arrival = any("fileArrivalDateTime" in r.steps for r in ordered)
    if needs_arrival and INPUT_FILE_COLUMN in df.columns and _ARRIVAL not in df.columns:
        df = df.withColumn(_ARRIVAL, arrival_instant(F.col(INPUT_FILE_COLUMN), arrival_zone))
    for rule in ordered:
        for step in rule.steps:
            _apply_step(cols, rule, step, params)
    return df.selectExpr(*cols.select())


def named_view(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()) -> DataFrame:
    """Source fields under their standard names, keeping their exact decoded types.

    Uses the rename and extract rules of a rule set for the names only, so
    amounts stay exact decimals for reporting.
    """
    cols = _Columns(df)
    out = [quote_name(k) for k in keep]
    seen = {k.lower() for k in keep}
    for rule in rules:
        steps = rule.steps
        if ("renameColumn" in steps or "extractNested" in steps) and rule.target and rule.src:
            if rule.target.lower() in seen:
                continue
            sql, _ = cols.resolve(rule.src)
            out.append(f"{sql} AS {quote_name(rule.target)}")
            seen.add(rule.target.lower())
    return df.selectExpr(*out)
