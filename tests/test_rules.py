from decimal import Decimal

import pytest
from pyspark.sql import types as T

from feedspark.operators.rules import Rule, SqlExpr, apply_rules, execution_order


@pytest.fixture
def base(spark):
    schema = (
        "vendor decimal(11,0), cost decimal(11,2), text_num string, "
        "grp struct<a:int, b:struct<c:string>>, input_file_name string"
    )
    rows = [(Decimal(12345678901), Decimal("-12.75"), "12.7", (7, ("x",)), "file:/feeds/p/partn_key_yr_hr=2026030101/F_TfrDt_2026-03-01-10.00.00.000000.bin")]
    return spark.createDataFrame(rows, schema)


def test_rename_matrix(spark, base):
    rules = [
        Rule(src="vendor", target="v_long", transform="renameColumn", datatype="LongType"),
        Rule(src="cost", target="c_int", transform="renameColumn", datatype="IntegerType"),
        Rule(src="text_num", target="t_int", transform="renameColumn", datatype="IntegerType"),
    ]
    out = apply_rules(base, rules)
    types = dict(out.dtypes)
    assert types["v_long"] == "bigint" and types["c_int"] == "int" and types["t_int"] == "int"
    row = out.collect()[0]
    assert row.c_int == -12  # truncates toward zero
    assert row.t_int == 12  # text through a decimal
    assert "vendor" not in out.columns
    # Renamed in place: first column stays first.
    assert out.columns[0] == "v_long"


def test_rename_default_and_timestamp_give_string(spark, base):
    out = apply_rules(base, [
        Rule(src="cost", target="c", transform="renameColumn"),
        Rule(src="vendor", target="v", transform="renameColumn", datatype="TimestampType"),
    ])
    assert dict(out.dtypes)["c"] == "string" and dict(out.dtypes)["v"] == "string"
    assert out.collect()[0].c == "-12.75"


def test_extract_matrix(spark, base):
    out = apply_rules(base, [
        Rule(src="grp.a", target="a_keep", transform="extractNested"),
        Rule(src="grp.a", target="a_long", transform="extractNested", datatype="LongType"),
        Rule(src="grp.b.c", target="c", transform="extractNested", datatype="DoubleType"),
    ])
    types = dict(out.dtypes)
    assert types["a_keep"] == "int" and types["a_long"] == "string" and types["c"] == "double"
    assert "grp" in out.columns
    assert out.collect()[0].c is None


def test_add_column_precedence_and_types(spark, base):
    out = apply_rules(
        base,
        [
            Rule(target="n", transform="addColumn", datatype="IntegerType", is_default_null=True,
                 read_from_config=True, config_key="k", default_value="5"),
            Rule(target="p", transform="addColumn", read_from_config=True, config_key="k", default_value="5"),
            Rule(target="l", transform="addColumn", datatype="LongType", default_value="9"),
            Rule(target="e", transform="addColumn"),
            Rule(target="row_param", transform="addColumn", read_from_config=True, config_key="path"),
        ],
        {"k": "from-params", "path": SqlExpr("`input_file_name`")},
    )
    row = out.collect()[0]
    assert row.n is None and dict(out.dtypes)["n"] == "int"
    assert row.p == "from-params"
    assert row.l == "9" and dict(out.dtypes)["l"] == "string"
    assert row.e == ""
    assert row.row_param.startswith("file:/feeds")


def test_missing_parameter_is_an_error(spark, base):
    with pytest.raises(KeyError):
        apply_rules(base, [Rule(target="x", transform="addColumn", read_from_config=True, config_key="nope")])


def test_drops_run_last_and_dead_drop_keeps_target(spark, base):
    rules = [
        Rule(src="grp", transform="drop", target=None, name="drop_grp"),
        Rule(src="grp.a", target="a", transform="extractNested", name="a"),
        Rule(src="cost", target="due", transform="renameColumn,drop", datatype="DoubleType", name="due"),
        Rule(src="missing.path", transform="drop", target=None, name="noop"),
    ]
    assert [r.name for r in execution_order(rules)] == ["a", "drop_grp", "due", "noop"]
    out = apply_rules(base, rules)
    assert "grp" not in out.columns and "a" in out.columns and "due" in out.columns


def test_unknown_steps_are_skipped(spark, base):
    out = apply_rules(base, [Rule(src="cost", target="c", transform="renameColumn, bogus")])
    assert "c" in out.columns


def test_uuid_columns_are_independent_and_time_is_constant(spark, base):
    df = base.crossJoin(spark.range(50))
    out = apply_rules(df, [
        Rule(target="id", transform="uuid"),
        Rule(target="record_id", transform="uuid"),
        Rule(target="t", transform="dateTime", datatype="StringType", is_default_null=True),
        Rule(target="arrival", transform="fileArrivalDateTime"),
    ])
    rows = out.collect()
    ids = [r.id for r in rows]
    assert len(set(ids)) == 50 and all(r.id != r.record_id for r in rows)
    assert len({r.t for r in rows}) == 1 and rows[0].t is not None
    assert dict(out.dtypes)["t"] == "timestamp"
    # 10:00 Chicago standard time is 16:00 UTC.
    assert str(rows[0].arrival) == "2026-03-01 16:00:00"
