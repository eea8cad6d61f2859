"""Column profiles on handmade rows, and the approximate profile against the exact one."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import types as T

from larder.operators.profile import profile_columns
from larder.plans import profiles


def _by_column(df):
    return {r["column"]: r.asDict() for r in df.collect()}


def test_profile_of_handmade_rows(spark):
    schema = T.StructType([
        T.StructField("n", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("f", T.FloatType()),
        T.StructField("s", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("d", T.DecimalType(18, 2)),
        T.StructField("b", T.BooleanType()),
        T.StructField("empty", T.StringType()),
    ])
    rows = [
        (1, 0.0, 4.5, "b", dt.datetime(2021, 1, 1, 10, 0), decimal.Decimal("1.50"), True, None),
        (1, -0.0, 1e-5, "a", dt.datetime(2021, 1, 1, 10, 0, 0, 1), decimal.Decimal("1.50"), False, None),
        (None, math.nan, None, "", None, decimal.Decimal("-2.00"), None, None),
        (3, 1e22, 5.0, "b", dt.datetime(2020, 12, 31), None, True, None),
        (-7, -2.5, 5.0, None, dt.datetime(2020, 12, 31), decimal.Decimal("0.00"), True, None),
    ]
    got = _by_column(profile_columns(spark.createDataFrame(rows, schema), "t"))
    assert {c: got[c]["rows"] for c in got} == {c: 5 for c in got}
    assert got["n"] == {"table": "t", "column": "n", "rows": 5, "nulls": 1, "distinct_values": 3,
                          "min_value": "-7", "max_value": "3"}
    # Zero and negative zero are one value; NaN is one more and sorts above every number.
    assert got["x"]["distinct_values"] == 4
    assert got["x"]["min_value"] == "-2.5"
    assert got["x"]["max_value"] == "NaN"
    assert (got["f"]["nulls"], got["f"]["distinct_values"], got["f"]["min_value"], got["f"]["max_value"]) == \
        (1, 3, "0.00001", "5")
    assert (got["s"]["nulls"], got["s"]["distinct_values"], got["s"]["min_value"], got["s"]["max_value"]) == \
        (1, 3, "", "b")
    assert (got["ts"]["distinct_values"], got["ts"]["min_value"], got["ts"]["max_value"]) == \
        (3, "2020-12-31 00:00:00", "2021-01-01 10:00:00")
    assert (got["d"]["distinct_values"], got["d"]["min_value"], got["d"]["max_value"]) == (3, "-2.00", "1.50")
    assert (got["b"]["nulls"], got["b"]["distinct_values"], got["b"]["min_value"], got["b"]["max_value"]) == \
        (1, 2, "false", "true")
    assert (got["empty"]["nulls"], got["empty"]["distinct_values"], got["empty"]["min_value"]) == (5, 0, None)


def test_approximate_profile_is_close_to_exact(spark, data_root, odd_dir):
    for base in (os.path.join(data_root, "sf0.01"), odd_dir):
        exact = {(r["table"], r["column"]): r for r in profiles.profile_columns(spark, base).collect()}
        approx = {(r["table"], r["column"]): r for r in profiles.profile_columns_approx(spark, base).collect()}
        assert exact.keys() == approx.keys()
        for key, e in exact.items():
            a = approx[key]
            assert (a["rows"], a["nulls"], a["min_value"], a["max_value"]) == \
                (e["rows"], e["nulls"], e["min_value"], e["max_value"])
            assert abs(a["distinct_values"] - e["distinct_values"]) <= 0.05 * max(e["distinct_values"], 1)


def test_decimal_extremes_keep_every_digit(spark):
    d = decimal.Decimal
    df = spark.createDataFrame(
        [(d("9999999999999999.99"), d("0.0001")), (d("-9999999999999999.99"), d("-1.2345")),
         (d("123456789012345.67"), None), (d("-0.05"), d("0.0000"))],
        "big decimal(18,2), small decimal(5,4)")
    got = _by_column(profile_columns(df, "t"))
    assert (got["big"]["min_value"], got["big"]["max_value"]) == ("-9999999999999999.99", "9999999999999999.99")
    assert (got["small"]["min_value"], got["small"]["max_value"]) == ("-1.2345", "0.0001")
    assert (got["big"]["distinct_values"], got["small"]["distinct_values"], got["small"]["nulls"]) == (4, 3, 1)


def test_local_timestamps_do_not_depend_on_the_session_zone(spark):
    # 02:30 on 2021-03-14 does not exist in New York; as a wall-clock value it is still its own value.
    rows = [(dt.datetime(2021, 3, 14, 2, 30),), (dt.datetime(2021, 3, 14, 3, 30),),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 999999),), (dt.datetime(2099, 1, 2, 3, 4, 5),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = profile_columns(df, "t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r["distinct_values"], r["min_value"], r["max_value"]) == (4, "1969-12-31 23:59:59", "2099-01-02 03:04:05")
