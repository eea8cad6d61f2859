"""Copy-format text export and import on handmade awkward values, and file-order numbering."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

from pyspark.sql import types as T

from larder.sources.copytext import export_text, import_columns, import_text, lines_in_file_order, to_lines

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(18, 2)),
])

# Made-up rows whose text holds every character the format escapes.
ROWS = [
    (1, "plain", 4.5, 5.0, True, dt.datetime(2021, 12, 28, 14, 53), decimal.Decimal("10.50")),
    (2, "comma, inside", 0.1, 1e-5, False, dt.datetime(2021, 1, 1, 0, 0, 0, 120000), decimal.Decimal("-0.01")),
    (3, "back\\slash and \\N and \\,", 1e10, 1e22, None, None, None),
    (4, "line\nbreak\rreturn\ttab", -0.0, -2.5, True, dt.datetime(1999, 12, 31, 23, 59, 59), decimal.Decimal("0.00")),
    (5, "\\N", None, math.inf, False, dt.datetime(2020, 2, 29, 0, 0, 0, 1), decimal.Decimal("1")),
    (6, None, 3.4028234663852886e38, -math.inf, True, dt.datetime(2021, 6, 1), decimal.Decimal("99.99")),
    (7, "  outer spaces  ", 2.0, math.nan, None, None, None),
    (8, "", None, None, None, None, None),
    (9, "кириллица, ё и й", 1.25, 123456789.125, True, None, decimal.Decimal("5.00")),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a):
            return math.isnan(b)
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


def test_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    original = {r["id"]: r for r in df.collect()}
    for delimiter in (",", "\t", "|"):
        path = os.path.join(tempfile.mkdtemp(prefix="copytext-"), "out")
        export_text(df, path, delimiter)
        back = {r["id"]: r for r in import_text(spark, path, SCHEMA, delimiter).collect()}
        assert len(back) == len(ROWS)
        for key, want_row in original.items():
            got = back[key]
            for f in SCHEMA.fields:
                assert _same(got[f.name], want_row[f.name]), (delimiter, key, f.name, got[f.name])


def test_field_text_forms(spark):
    df = spark.createDataFrame(ROWS[:2], SCHEMA)
    lines = sorted(r["line"] for r in to_lines(df).collect())
    assert lines == ["1,plain,4.5,5,t,2021-12-28 14:53:00,10.50",
                     "2,comma\\, inside,0.1,0.00001,f,2021-01-01 00:00:00.12,-0.01"]


def test_lines_are_numbered_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="names-")
    names = [f"name {i}" for i in range(2500)]
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(names[:1200]) + "\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(names[1200:]) + "\n")
    got = sorted((r["line_no"], r["line"]) for r in lines_in_file_order(spark, folder).collect())
    assert got == [(i + 1, n) for i, n in enumerate(names)]
    city = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    loaded = sorted(tuple(r) for r in import_columns(spark, folder, city, ["name"], start=101).collect())
    assert loaded == [(101 + i, n) for i, n in enumerate(names)]
