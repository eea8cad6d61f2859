"""All five stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(seed: int, words: int = 150) -> str:
    """Made-up prose without repeated three-word runs: a sentence per line."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 15]).capitalize() + "." for i in range(0, words, 15))


def _run(spark, tmp_path, docs, items):
    base = str(tmp_path)
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    return corpus_pipeline.run(spark, base)


def test_each_stage_takes_effect_and_good_documents_stay(spark, tmp_path):
    good = [(i, _text(i), "en", "ab"[i % 2] if i % 5 else None, None) for i in range(20)]
    item = _text(900, 45)
    lines = _text(901, 60)  # a passage of four lines that two documents share
    docs = good + [
        (30, good[3][1], "en", "a", 1),  # an exact copy
        (31, good[4][1].replace("\n", " ") + " More.", "en", "a", 1),  # a near copy without any common line
        (32, _text(32) + "\n" + item + "\n" + _text(33), "en", "b", 1),  # holds a benchmark item
        (33, None, None, None, None), (34, "", "en", "a", 0), (35, "too short", "en", "a", 9), good[6],
        (40, _text(40) + "\n" + lines, "en", "a", 1), (41, _text(41) + "\n" + lines, "en", "a", 1)]
    out = _run(spark, tmp_path, docs, [(1, item), (2, None), (3, "")])
    rows = {r.doc_id: r for r in out.collect()}
    assert sorted(rows) == [*range(20), 40, 41] and out.count() == len(rows)
    assert all(rows[i].text == text for i, text, *_ in good)
    assert rows[40].text == _text(40) + "\n" + lines and rows[41].text.strip() == _text(41)
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and len(out.columns) == 9


def test_no_documents(spark, tmp_path):
    assert _run(spark, tmp_path, [], [(1, "some benchmark item of a few words")]).count() == 0
