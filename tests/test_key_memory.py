"""Rules on keys: right results, and no task that holds the keys of a whole table."""

from __future__ import annotations

import pytest

from larder.operators import audits, profile, relations
from larder.schema import SPECS, ForeignKey, L, S, TableSpec


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(relations, "KEYS_PER_TASK", 2)


def dealt_out_before_counting(df, capsys) -> bool:
    """Whether rows move to the task of their key before any task counts keys; a plan lists its last step first."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return "HashAggregate" in plan and plan.rindex("Exchange") > plan.rindex("HashAggregate")


def test_references_to_a_large_table_are_looked_up_before_they_are_counted(spark, small_tasks, capsys):
    child = spark.createDataFrame([(1,), (1,), (7,), (7,), (8,), (None,), (3,)], "ref bigint")
    parent = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "id bigint")
    found = audits.orphan_values(child, "ref", parent)
    assert sorted(map(tuple, found.collect())) == [(7, 2), (8, 1)]
    assert dealt_out_before_counting(found, capsys)


def test_primary_keys_are_dealt_out_before_they_are_counted(spark, small_tasks, capsys):
    rows = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, None), (None, None), (3, 1)], "orderid bigint, mealid bigint")
    found = audits.audit_primary_key(rows, SPECS["basket"])
    assert sorted(map(tuple, found.collect())) == [("basket", "1|5", 2), ("basket", "2|\\N", 1), ("basket", "\\N|\\N", 1)]
    assert dealt_out_before_counting(found, capsys)


def test_loads_deal_keys_out_before_they_are_counted(spark, small_tasks, capsys):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 9), (4, None), (4, None)], "orderid bigint, promocodeid bigint")
    parents = {"food_order": spark.createDataFrame([(1,), (3,), (4,)], "id bigint"),
               "promocode": spark.createDataFrame([(5,), (6,), (7,)], "id bigint")}
    found = audits.bad_keys(rows, SPECS["applied_promocode"], parents)
    assert sorted(map(tuple, found.collect())) == [
        ("foreign_key:orderid", "|2"), ("foreign_key:promocodeid", "|9"), ("primary_key", "|1|5")]
    assert dealt_out_before_counting(found, capsys)


def test_profiles_deal_rows_out_before_values_are_counted(spark, small_tasks, capsys):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, None), (3, "b"), (3, "b"), (None, "c")], "id bigint, name string")
    found = profile.profile_tables({"t": rows})
    assert sorted(map(tuple, found.collect())) == [("t", "id", 6, 1, 3, "1", "3"), ("t", "name", 6, 1, 3, "a", "c")]
    assert dealt_out_before_counting(found, capsys)


@pytest.mark.parametrize("has_children", [False, True])
def test_a_primary_key_that_is_a_reference_is_judged_by_both_rules(spark, has_children, capsys):
    specs = [TableSpec("parent", (("id", L),), primary_key=("id",)),
             TableSpec("child", (("id", L), ("name", S)), primary_key=("id",), unique=("name",), foreign_keys=(ForeignKey("id", "parent"),))]
    tables = {"parent": spark.createDataFrame([(1,), (1,), (2,), (None,)], specs[0].schema),
              "child": spark.createDataFrame([(1, "a"), (1, "a"), (3, "b"), (3, "b"), (None, "c"), (None, None), (2, "d")], specs[1].schema)}
    expected = {("parent", "not_null:id"): 1, ("parent", "primary_key"): 3, ("child", "not_null:id"): 2, ("child", "primary_key"): 6,
                ("child", "unique:name"): 4, ("child", "foreign_key:id"): 2}
    if has_children:
        specs.append(TableSpec("part", (("id", L), ("childid", L)), primary_key=("id",), foreign_keys=(ForeignKey("childid", "child"),)))
        tables["part"] = spark.createDataFrame([(1, 1), (2, 3), (3, 9), (4, 9), (5, None)], specs[2].schema)
        expected |= {("part", "not_null:id"): 0, ("part", "primary_key"): 0, ("part", "foreign_key:childid"): 2}
    report = audits.integrity_counts(tables, specs)
    assert {(r.table, r.rule): r.violations for r in report.collect()} == expected
    # Groups that need no lookup and break no rule are left out before the rest moves to the lookup.
    capsys.readouterr()
    report.explain()
    lookup = capsys.readouterr().out.split("Window [", 1)[1]
    assert "needed" in lookup[lookup.index("Exchange"):]


def test_payments_give_their_order_once_for_both_rules(spark):
    payments = spark.createDataFrame([(1, 1, "{}", None), (2, 1, "{}", None), (None, 1, "{}", None)], SPECS["payment"].schema)
    catalog = []
    rows = audits._rule_rows(payments, SPECS["payment"], False, catalog).where("k1 IS NOT NULL")
    assert sorted(r.k1 for r in rows.collect()) == [1, 2]
    assert len({r.rid for r in catalog if r.rule in ("primary_key", "foreign_key:orderid")}) == 1
