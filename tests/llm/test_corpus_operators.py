"""Corpus operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from larder.llm import (class_model, decontamination, licenses, line_dedup, mixing, quality,
                        repeated_bytes, similar_documents, urls)
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string"


def invented(seed: int, n: int, sep: str = " ") -> str:
    rng = random.Random(seed)
    return sep.join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9))) for _ in range(n))


LONG = invented(1, 300)
PASSAGE = invented(2, 60)
ROWS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG.replace(LONG.split()[150], "changed"), "a"),
    (4, invented(3, 200) + " " + PASSAGE + " " + invented(4, 100), "b"),
    (5, invented(5, 80) + " " + PASSAGE + " " + invented(6, 90), None),
    (6, None, "b"), (7, "", "b"), (8, "one two three", "a"), (9, "one two three", "a"), (9, "one two three", "a"),
    (10, "again again " * 400, "b"), (11, invented(7, 120), "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_plain_counts(spark):
    texts = ["a b c a b c", "x\ny\nx\n\n", None, "", " # $ word|s ", invented(9, 100), "no no no " * 40]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in quality.with_ledger(df).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\f\v")]
        found = row["ledger"]
        assert (found["n_words"], found["word_chars"], found["n_dup_lines"], found["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_quality_policies_and_ablation(spark, docs, nothing):
    clash = docs.withColumn("ledger", F.lit(1)).withColumn("N_WORDS", F.lit(2))
    kept = quality.keep_good(clash)
    assert kept.columns == clash.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 4, 5, 11}
    assert quality.keep_good(nothing).count() == 0
    ledger = spark.createDataFrame([(1,), (3,), (2,), (0,)], "failed bigint")
    assert {tuple(r) for r in quality.ablation(ledger, quality.BASE).collect()} == {
        ("few_words", 2, 1), ("repeated_words", 2, 1)}


def test_license_phrases_and_similar_blocks(spark, nothing):
    texts = ["Released under the MIT License. cc by-nc", "x " * 500 + "This work is licensed under the GNU General "
             "Public License, version 3.", "the license of the work", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r for r in licenses.find_licenses(df).collect()}
    assert (found[0]["base_labels"], found[0]["n_base"], found[0]["first_word"], found[0]["last_word"]) == (
        "cc-by-nc,mit", 2, 1, 5)
    assert (found[1]["base_labels"], found[1]["labels"], found[1]["first_word"]) == ("", "gpl-3", None)
    assert [found[i]["labels"] for i in (2, 3, 4)] == ["", "", ""] and found[3]["n_words"] == 0
    assert licenses.find_licenses(nothing).count() == 0


def test_all_licenses_of_a_block_are_found(spark):
    said = {label: text for text, label in licenses.STATEMENTS}
    lesser = said["lgpl"] + " version 3"
    texts = [said["mpl-2"] + " " + said["gpl-3"], said["gpl-3"] + " " + lesser, lesser, said["mpl-2"] + " by apache",
             said["apache-2"] + " " + said["mpl-2"], " ".join(said.values())]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r["doc_id"]: r["labels"] for r in licenses.find_licenses(df).collect()} == {
        0: "gpl-3,mpl-2", 1: "gpl-3,lgpl", 2: "lgpl", 3: "mpl-2", 4: "apache-2,mpl-2", 5: ",".join(sorted(said))}


def test_similar_blocks_match_a_plain_search(spark):
    rng = random.Random(8)
    vocabulary = invented(40, 60).split()
    statements = tuple((" ".join(vocabulary[k:k + 10]), f"s{k}") for k in range(0, 60, 10))
    texts = []
    for i in range(60):
        words = []
        for k, (text, _) in enumerate(rng.sample(statements, 3)):
            part = [w for w in text.split() if rng.random() < 0.85]
            rng.shuffle(part)
            words += invented(500 + 3 * i + k, rng.randint(3, 15)).split() + part
        texts.append(" ".join(words))
    expected = {}
    for i, text in enumerate(texts):
        words = text.split()
        runs = [set(words[s:s + 20]) for s in range(0, len(words), 10)]
        expected[i] = ",".join(label for said, label in statements if any(len(r & set(said.split())) >= 8 for r in runs))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = licenses.find_licenses(df, statements, {"no such phrase": "none"}, 0.8)
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == expected and len(set(expected.values())) > 5


@pytest.mark.parametrize("weights", [[5, 3, 2], [1, 1, 1, 7], [1], [13, 7, 80]])
def test_fair_schedule_stays_within_one_block(weights):
    done, total = Counter(), sum(weights)
    for source, _, slot in mixing.fair_period(weights):
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * w / total) < 1 for s, w in enumerate(weights))


def test_mix_keeps_every_row(docs, nothing):
    clash = docs.withColumn("mix_slot", F.lit("x"))
    mixed = mixing.mix_sources(clash, F.length("text"), block_size=500)
    assert mixed.columns[:4] == clash.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r[0] for r in ROWS)
    assert mixing.mix_sources(nothing, F.length("text")).count() == 0


def test_leaks_are_found_at_their_place(spark, docs, nothing):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, None), (3, "too short"), (4, invented(99, 40))],
                                  "item_id int, text string")
    found = decontamination.find_leaks(docs, items)
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found.collect()} == {(4, 1, 200), (5, 1, 80)}
    assert decontamination.without_leaks(docs, items).count() == len(ROWS) - 2
    assert decontamination.find_leaks(nothing, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    rows = [(i, u) for i, u in enumerate(
        ["http://A.Example.NET/en/x?q=/", "http://example.net/de", "http://notexample.net/en/", "ftp://x.org/fr/1#a",
         "http://example.com", "no url", None, ""] + [f"http://s{i}.net/{i}" for i in range(30)])]
    found = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string")).collect()}
    assert (found[0]["host"], found[0]["path"], found[0]["rule"]) == ("a.example.net", "/en/x", "example.net/en/")
    assert [found[i]["rule"] for i in range(1, 8)] == ["net/", "net/", "org/fr/", None, None, None, None]
    assert found[5]["host"] == "" and {r["verdict"] for r in found.values()} == {"allow", "block"}
    assert urls.judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0


def test_removed_bytes_match_a_plain_search(spark, docs, nothing):
    seen: set[bytes] = set()
    expected = {}
    for key, text, _ in [r for r in ROWS if r[0] != 9]:
        body = (text or "").encode()
        gone = set()
        for i in range(len(body) - 99):
            if body[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(body[i:i + 100])
        expected[key] = (len(body), len(gone), sha256(bytes(b for i, b in enumerate(body) if i not in gone)).hexdigest())
    found = repeated_bytes.remove_repeats(docs.where("doc_id <> 9")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found} == expected
    assert repeated_bytes.remove_repeats(docs).count() == len(ROWS)
    assert repeated_bytes.remove_repeats(nothing).count() == 0


def test_repeated_runs_of_lines_go(spark, nothing):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\ny"), (3, "b\nz"), (4, "a\nb\nc\nd"), (5, None), (6, ""), (7, "q\nr\nq\nr")]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("row", F.lit(0))
    left = line_dedup.drop_repeated_lines(df)
    assert left.columns == df.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        1: "a\nb\nc\nd", 2: "x\n\ny", 3: "b\nz", 5: None, 6: "", 7: "q\nr"}
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_a_long_line_repeated_alone_goes(spark):
    short = " ".join("abcdefghijkl"[:line_dedup.LONG_LINE - 1])
    rows = [(1, f"first\n{PASSAGE}\nsecond"), (2, f"third\n  {PASSAGE}"), (3, f"{PASSAGE}\nfourth\n{PASSAGE}"), (4, PASSAGE),
            (5, short), (6, f"{short}\nfifth"), (7, f"{short} word"), (8, f"sixth\n{short} word\nfifth"),
            (9, f"{PASSAGE}\nfourth")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        1: rows[0][1], 2: rows[1][1], 3: "fourth", 5: short, 6: rows[5][1], 7: rows[6][1], 8: "sixth\nfifth"}


def test_a_long_line_without_spaces_goes(spark):
    unspaced = "\u6f22" * line_dedup.LONG_CHARS
    rows = [(1, unspaced), (2, f"first\n{unspaced}"), (3, unspaced[1:]), (4, f"second\n{unspaced[1:]}")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: unspaced, 2: "first", 3: rows[2][1], 4: rows[3][1]}


def test_class_model_beats_single_words_on_held_out_text(spark, nothing):
    rng = random.Random(3)
    pairs = [(f"n{i}", f"v{i}") for i in range(40)]
    texts = [" ".join(w for _ in range(40) for w in (rng.choice(pairs)[0], rng.choice(pairs)[1])) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)) + [(900, None), (901, "Unseen words")], "doc_id int, text string")
    rows = class_model.score_texts(df, F.col("doc_id") % 5 == 1).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)
    counts = Counter(w for i, t in df.collect() if i % 5 != 1 for w in [*(t or "").lower().split(), "\n"])
    total = sum(counts.values())
    row = next(r for r in rows if r["doc_id"] == 1)
    expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*texts[1].split(), "\n"])
    assert row["base_score"] == pytest.approx(expected) and row["train_tokens"] == total
    assert class_model.score_texts(nothing, F.lit(False)).count() == 0


def test_rarer_words_join_the_class_of_words_used_alike(spark):
    rng = random.Random(4)
    nouns, verbs = [f"n{i}" for i in range(900)], [f"v{i}" for i in range(900)]
    texts = [" ".join(w for _ in range(50) for w in (rng.choice(nouns), rng.choice(verbs))) for _ in range(600)]
    words = spark.createDataFrame([(t.split(),) for t in texts], "words array<string>")
    frequent = nouns[:500] + verbs[:500]
    of = np.full(class_model.UNITS, 0)
    of[500:1000], of[class_model.OTHER], of[class_model.END] = 1, class_model.CLASSES - 2, class_model.CLASSES - 1
    table = np.zeros((class_model.CLASSES, class_model.CLASSES))
    place = {w: of[i] for i, w in enumerate(frequent)}
    for text in texts:
        chain = [of[class_model.END], *[place.get(w, of[class_model.OTHER]) for w in text.split()], of[class_model.END]]
        for a, b in zip(chain, chain[1:]):
            table[a, b] += 1
    found = class_model.rarer_words(words, frequent, of, table).collect()
    counts = Counter(w for t in texts for w in t.split())
    assert {r["word"]: r["n"] for r in found} == {w: n for w, n in counts.items() if w not in place}
    assert all(r["class"] == (r["word"][0] == "v") for r in found)


def test_classes_of_near_duplicates(docs, nothing):
    rows = similar_documents.document_links(docs).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in rows} == {
        (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0), (5, 5, 0), (8, 8, 2), (9, 8, 2), (10, 10, 0), (11, 11, 0)}
    kept = similar_documents.keep_first(docs.withColumn("later", F.lit(1)))
    assert {r["doc_id"] for r in kept.collect()} == {1, 4, 5, 6, 7, 8, 10, 11}
    assert similar_documents.document_links(nothing).count() == 0
