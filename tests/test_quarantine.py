"""The row-level load keeps out bad rows and all that refers to them, and nothing else."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from larder.operators import audits
from larder.operators.audits import RULE
from larder.operators.quarantine import quarantine_load
from larder.plans import loads
from larder.schema import SPECS, TABLES
from larder.sources.tables import read_table, table_path


@pytest.mark.parametrize("which", ["small", "odd"])
def test_loaded_tables_break_no_rule(spark, small_dir, odd_dir, which, tmp_path):
    base, out = (small_dir if which == "small" else odd_dir), str(tmp_path / "out")
    report = loads.quarantine_load(spark, base, out).collect()
    assert {r.table for r in report} == {t.name for t in TABLES}
    assert all(r.rows_read == r.copies + r.quarantined + r.loaded for r in report)
    loaded = {t.name: spark.read.parquet(table_path(f"{out}/loaded", t.name)) for t in TABLES}
    assert audits.integrity_counts(loaded, list(TABLES)).where("violations > 0").collect() == []
    for r in report:
        set_aside = spark.read.parquet(table_path(f"{out}/quarantined", r.table))
        raw = read_table(spark, base, r.table)
        assert set_aside.count() == r.quarantined and set_aside.where(f"{RULE} IS NULL").count() == 0
        assert set_aside.drop(RULE).exceptAll(raw).count() == 0


def test_a_bad_city_keeps_out_all_that_depends_on_it(spark, tmp_path):
    day = dt.datetime(2023, 1, 1)
    rows = {  # made-up people and phones
        "city": [(1, "Good"), (2, "Twice"), (3, "Twice"), (4, "Good too"), (4, "Good too")],
        "address": [(1, "s", "1", None, None, None, None, 1), (2, "s", "1", None, None, None, None, 2), (3, None, "1", None, None, None, None, 1)],
        "buyer": [(1, "A", "B", "71", None, 1), (2, "A", "B", "72", 2, 1), (3, "A", "B", "73", 1, 4)],
        "courier": [(1, "A", "B", "71", 5.0, 1)],
        "meal": [(1, "Soup", 5, None, None, None, 1.0, 1.0, 1.0, 1.0), (2, "Salad", 5, None, None, None, -1.0, None, None, None)],
        "promocode": [(1, "X", "0.1", True, '{"a": 1}', None, None, None), (2, "X", "0.1", True, "{'a': 1}", None, None, None),
                      (3, "X", "0,1", True, None, None, None, None)],
        "food_order": [(1, day, True, False, 1, 1, None, None, 5, 0), (1, day, True, False, 1, 1, None, None, 5, 0),
                       (2, day, True, False, 2, 1, None, None, 5, 0), (3, day, True, False, 1, 2, None, None, 5, 0),
                       (4, day, True, False, 3, 1, None, None, 5, 0)],
        "basket": [(1, 1, 1, 5), (2, 1, 1, 5), (3, 1, 1, 5), (4, 1, 1, 5), (4, 1, 1, 5), (4, 2, 1, 5)],
        "payment": [(1, 1, "{}", day), (4, 1, "{", day), (2, 1, None, None)],
        "feedback": [(1, 5, 5, "ok"), (1, 5, 5, "ok"), (4, 5, 5, "ok"), (4, 4, 5, "ok")],
        "order_queue": [(1, day, 3, 1), (4, day, 3, 9), (3, day, 3, None)],
        "applied_promocode": [(1, 1), (1, 2), (4, 1), (4, 1)],
    }
    money = {"meal": (2,), "food_order": (8, 9), "basket": (3,)}
    tables = {name: spark.createDataFrame(
        [tuple(Decimal(v) if i in money.get(name, ()) else v for i, v in enumerate(r)) for r in data], SPECS[name].schema)
        for name, data in rows.items()}
    report = {r.table: (r.rows_read, r.copies, r.quarantined, r.loaded) for r in quarantine_load(spark, tables, str(tmp_path / "out")).collect()}
    assert report == {
        "city": (5, 1, 2, 2), "address": (3, 0, 2, 1), "buyer": (3, 0, 1, 2), "courier": (1, 0, 0, 1), "meal": (2, 0, 1, 1),
        "promocode": (3, 0, 2, 1), "food_order": (5, 1, 2, 2), "basket": (6, 0, 5, 1), "payment": (3, 0, 2, 1),
        "feedback": (4, 1, 2, 1), "order_queue": (3, 0, 2, 1), "applied_promocode": (4, 1, 1, 2)}
    rules = {(r.id, r[RULE]) for r in spark.read.parquet(table_path(str(tmp_path / "out/quarantined"), "food_order")).collect()}
    assert rules == {(2, "foreign_key:customerid"), (3, "foreign_key:addressid")}


def test_the_report_reads_no_table_again_and_leaves_out_empty_ones(spark, small_dir, tmp_path, capsys):
    tables = {t.name: read_table(spark, small_dir, t.name) for t in TABLES}
    for name in ("basket", "promocode"):
        tables[name] = spark.createDataFrame([], SPECS[name].schema)
    report = quarantine_load(spark, tables, str(tmp_path / "out"))
    capsys.readouterr()
    report.explain()
    assert "FileScan" not in capsys.readouterr().out
    found = {r.table: r for r in report.collect()}
    assert set(found) == {t.name for t in TABLES} - {"basket", "promocode"}
    assert found["applied_promocode"].loaded == 0  # no promotion is left to refer to
    for name in ("basket", "promocode"):
        assert spark.read.parquet(table_path(str(tmp_path / "out/loaded"), name)).count() == 0


def test_known_table_sizes_are_not_counted_again(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 9)], "orderid bigint, promocodeid bigint")
    parents = {"food_order": spark.createDataFrame([(1,)], "id bigint"), "promocode": spark.createDataFrame([(5,)], "id bigint")}
    spark.sparkContext.setJobGroup("known-sizes", "")
    try:
        found = audits.bad_keys(rows, SPECS["applied_promocode"], parents, {"applied_promocode": 3, "food_order": 1, "promocode": 1})
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("known-sizes")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, audits.bad_keys(rows, SPECS["applied_promocode"], parents).collect()))


def test_two_problems_of_one_key_are_two_rows(spark):
    lines = spark.sql("SELECT 1L AS orderid, 2L AS mealid, 1 AS quantity, explode(array(NULL, -5.00, -5.00)) AS positionprice")
    got = sorted(tuple(r)[2:] for r in audits.audit_domains(lines, SPECS["basket"]).collect())
    assert got == [("1|2", "below_zero", 2), ("1|2", "null", 1)]
