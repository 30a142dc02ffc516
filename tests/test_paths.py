import pytest
from pyspark.sql import functions as F

from feedspark.functions import paths as P

TRANSFER_CASES = [
    ("2021-05-06-19.25.07.342610", "2021-05-07 00:25:07.342"),
    ("2021-01-06-19.25.07.342610", "2021-01-07 01:25:07.342"),
    ("2021-03-14-02.30.00.000000", "2021-03-14 08:30:00"),
    ("2021-11-07-01.30.00.000000", "2021-11-07 06:30:00"),
]


@pytest.mark.parametrize("token,expected", TRANSFER_CASES)
def test_transfer_time_to_utc(spark, token, expected):
    uri = f"file:/feeds/ap/in/x/partn_key_yr_hr=2021050619/AP_FileDt_20210506_TfrDt_{token}.bin"
    df = spark.createDataFrame([(uri,)], "u string")
    row = df.select(
        P.central_to_utc(P.parse_transfer_time(P.name_token("u"))).cast("string").alias("utc"),
        P.arrival_instant("u").alias("inst"),
    ).collect()[0]
    assert row.utc == expected
    assert str(row.inst).startswith(expected)


def test_transfer_time_independent_of_session_zone(spark):
    uri = "x_TfrDt_2021-05-06-19.25.07.342610.bin"
    df = spark.createDataFrame([(uri,)], "u string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(F.unix_micros(P.arrival_instant("u")).alias("m")).collect()[0].m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1620347107342000


@pytest.mark.parametrize(
    "name,valid,token",
    [
        ("a_TfrDt_2021-02-30-01.30.00.000000.bin", False, "2021-02-30-01.30.00.000"),
        ("a_TfrDt_pending-time-x.bin", False, "pending-time-x.bin"),
        ("a_FileDt_20210101.bin", True, None),
        ("a_TfrDt_2021-02-28-01.30.00.000000.bin", True, "2021-02-28-01.30.00.000"),
    ],
)
def test_token_validity(spark, name, valid, token):
    df = spark.createDataFrame([(name,)], "u string")
    row = df.select(P.name_token("u").alias("t"), P.transfer_time_valid(P.name_token("u")).alias("ok")).collect()[0]
    assert row.t == token and row.ok is valid


@pytest.mark.parametrize(
    "part,expected",
    [
        ("partn_key_yr_hr=2026030514", 2026030514),
        ("partition", 0),
        ("partn_key_yr_hr=", 0),
        ("a=1/b=2", None),
        ("k=abc", None),
    ],
)
def test_partition_value(spark, part, expected):
    df = spark.createDataFrame([(part,)], "p string")
    assert df.select(P.partition_value("p").alias("v")).collect()[0].v == expected


def test_zone_paths_and_partition_path(spark):
    df = spark.createDataFrame([("/some/in/path/in/x",), ("/no/zone",)], "p string")
    rows = df.select(P.error_zone_path("p").alias("e"), P.recon_zone_path("p").alias("r")).collect()
    assert rows[0].e == "/some/error/path/in/x" and rows[0].r == "/some/recon/path/in/x"
    assert rows[1].e == "/no/zone"
    one = spark.createDataFrame([("/some/base/write/path",)], "r string")
    got = one.select(P.partition_path("r", F.lit(2021031220)).alias("x")).collect()[0].x
    assert got == "/some/base/write/path/partn_key_yr_hr=2021031220"
