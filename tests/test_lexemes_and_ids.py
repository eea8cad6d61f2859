"""Lexeme normalization and surrogate ids on handmade rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators.changes import assign_ids
from larder.operators.search import normalize_lexemes


def test_words_become_their_stems(spark):
    names = spark.createDataFrame(
        [(1, "Салат из свежих овощей"), (2, "и в на"), (3, None), (4, "Овощи, овощи!"), (5, "Суп\u0438\u0306"), (6, "")],
        "id bigint, name string")
    forms = spark.createDataFrame(
        [("и", None), ("в", None), ("на", None), ("из", None), ("Овощей", "овощ"), ("овощи", "овощ"), ("овощи", "овощи"),
         ("свежих", "свеж"), ("свежих", "свеж"), ("супй", "суп"), (None, "x")], "form string, stem string")
    got = {r["id"]: r["lexemes"] for r in normalize_lexemes(names, "id", "name", forms).collect()}
    assert got == {1: ["овощ", "салат", "свеж"], 2: [], 3: None, 4: ["овощ", "овощи"], 5: ["суп"], 6: []}


def test_assign_ids_does_not_depend_on_partitioning(spark):
    # Made-up couriers; two rows are exact copies and one has null sort keys.
    rows = [("7", "Ivanov", "Ivan"), ("3", "Petrov", "Petr"), ("3", "Petrov", "Petr"),
            (None, None, "Nobody"), ("5", "Sidorov", None), ("1", "A", "B")] * 40
    base = spark.createDataFrame(rows, "phone string, lastname string, firstname string")
    results = []
    for parts in (1, 3, 17):
        shuffled = base.repartition(parts, F.rand(parts))
        out = assign_ids(shuffled, 1000, ["phone", "lastname", "firstname"])
        results.append(sorted(tuple(r) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    ids = [r[0] for r in results[0]]
    assert ids == list(range(1001, 1001 + len(rows)))
    by_id = dict((r[0], r[1:]) for r in results[0])
    assert by_id[1001][0] is None
    phones = [by_id[i][0] for i in sorted(by_id) if by_id[i][0] is not None]
    assert phones == sorted(phones)
