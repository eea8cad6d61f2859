"""Spelling variants against a brute-force search of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.llm import spelling

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_brute_force(spark):
    rng = random.Random(11)
    words = {"".join(rng.choice("abé\U0001d4d0") for _ in range(rng.randint(1, 6))) for _ in range(700)}
    counts = {w: rng.choice([1, 1, 2, 3, 5, 9, 20, 50]) for w in sorted(words)} | {"a" * 300: 4, "a" * 299: 9, "": 7}
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(7)
    got = spelling.spelling_variants(df)
    assert got.columns == COLUMNS
    assert {r.word: tuple(r)[1:] for r in got.collect()} == _brute_force(counts)


def test_words_of_odd_documents(spark):
    docs = spark.createDataFrame(
        [(1, "Straße straße, STRAße! x", "a"), (1, "Straße straße, STRAße! x", "a"), (2, None, None), (3, "", "b"), (4, "abc1defgh defgh" * 2, "b")],
        "doc_id bigint, text string, WORD string")
    counts = {r.word: r.n for r in spelling.word_counts(docs, typed=lambda word, doc: word).collect()}
    assert counts == {"straße": 6, "defgh": 3}
    empty = spelling.spelling_variants(spelling.word_counts(docs.where("doc_id > 9")))
    assert empty.columns == COLUMNS and empty.count() == 0


def test_typing_errors_leave_out_the_same_character(spark):
    words = spark.range(20_000).select(F.lit("abcde").alias("w"), "id")
    typed = {r[0]: r[1] for r in words.groupBy(spelling.with_typing_errors(F.col("w"), F.col("id"))).count().collect()}
    assert set(typed) == {"abcde", "bcde", "acde", "abde", "abce", "abcd"}
    assert 150 < 20_000 - typed["abcde"] < 270
