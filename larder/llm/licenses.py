"""License scan: exact phrases, and text blocks that contain most of a license statement.

Two findings per document, both over the whole text:

- every place where the words of a known phrase stand consecutively;
- every block of text that holds at least ``threshold`` of the distinct words
  of a license statement, found by an exact set-similarity join. Words are
  ordered by their frequency in the corpus, rarest first. A block that contains
  enough of a statement must hold one of the statement's rarest words (prefix
  filter), have enough known words (length filter) and have enough of them left
  after the first common word (position filter). The few remaining pairs are
  compared exactly.

A block can hold several statements, and all count. Only where two share their
place does the better one win: the words of one license often include nearly all
of another's, as with the lesser and the general public license.

Blocks are runs of ``2 * n`` words that start every ``n`` words, where ``n`` is
the length of the longest statement, so each statement lies inside one block.
A null or empty text has no words and no findings. Repeated rows get equal
results, and an empty table gives an empty one.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.common import plain_words, read_corpus, written

# Phrases that name a license beyond doubt, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# License statements as projects write them, with their labels.
STATEMENTS = (
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
     "general public license", "gpl"),
    ("this work is licensed under the gnu lesser general public license", "lgpl"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under the mozilla public license version 2 0", "mpl-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
)
THRESHOLD = 0.95


def phrase_places(words: str, phrases: dict[str, str]) -> Column:
    """(at, label) for every place in the array column ``words`` where a phrase stands."""
    w = F.col(words)

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split(" ")
        present = F.lit(True)
        for part in parts:
            present = present & F.array_contains(w, part)

        def here(first: Column, i: Column) -> Column:
            found = first == parts[0]
            for k, part in enumerate(parts[1:], 1):
                found = found & F.coalesce(F.get(w, i + k) == part, F.lit(False))
            return F.when(found, F.struct(i.alias("at"), F.lit(label).alias("label")))

        return F.when(present, F.array_compact(F.transform(w, here))).otherwise(none)

    none = F.array().cast("array<struct<at:int,label:string>>")
    return F.concat(*[places(p, label) for p, label in phrases.items()])


def statement_sets(statements: tuple[tuple[str, str], ...], threshold: float) -> list[tuple[str, list[str], int]]:
    """(label, distinct words, words a block needs) per statement."""
    sets = [(label, list(dict.fromkeys(text.split(" ")))) for text, label in statements]
    return [(label, words, ceil(threshold * len(words) - 1e-9)) for label, words in sets]


def known_words(statements: tuple[tuple[str, str], ...]) -> list[str]:
    """The distinct words of all statements."""
    return sorted({word for text, _ in statements for word in text.split(" ")})


def scan_documents(docs: DataFrame, statements: tuple[tuple[str, str], ...], phrases: dict[str, str]) -> DataFrame:
    """(doc_id, n_words, places, known) per document: phrase places and the statement words it holds."""
    known = F.array(*[F.lit(x) for x in known_words(statements)])
    return docs.select("doc_id", plain_words("text").alias("words")).select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), phrase_places("words", phrases).alias("places"),
        F.array_intersect("words", known).alias("known"))


def text_blocks(docs: DataFrame, statements: tuple[tuple[str, str], ...], rare: list[str]) -> DataFrame:
    """(doc_id, at, run) for the texts that hold a word of ``rare``: every block's words, in text order."""
    step = max(len(text.split(" ")) for text, _ in statements)
    marks = F.array(*[F.lit(x) for x in rare])
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(step))
    held = docs.where(F.col("text").rlike("(?i)" + "|".join(rare))).select("doc_id", plain_words("text").alias("words"))
    runs = held.select("doc_id", F.posexplode(F.transform(
        starts, lambda s: F.slice("words", s, F.lit(2 * step)))).alias("at", "run"))
    return runs.where(F.arrays_overlap("run", marks))


def best_places(run: str, words: Column, length: Column) -> Column:
    """(share, starts): the largest share of ``words`` in ``length`` consecutive words of ``run``, and where it stands."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(run) - length + 1, F.lit(1)))
    held = F.transform(starts, lambda s: F.struct(
        F.size(F.array_intersect(F.slice(run, s, length), words)).alias("n"), s.alias("at")))
    most = F.array_max(held)["n"]
    return F.struct((most / F.size(words)).alias("share"),
                    F.transform(F.filter(held, lambda x: x["n"] == most), lambda x: x["at"]).alias("starts"))


def without_overlaps(found: str) -> Column:
    """The statements of the array column ``found`` that have a place which no better statement shares.

    Better is the one with the larger share of its words there, then the longer one.
    Where two statements follow each other, the words that they have in common let a
    place move on by a few words; of such a row of places only the first can win.
    """
    def meets(x: Column, start: Column, y: Column) -> Column:
        starts = y["place"]["starts"]
        return F.exists(starts, lambda other: ~F.array_contains(starts, other - 1) & (
            start < other + y["length"]) & (other < start + x["length"]))

    def better(y: Column, x: Column) -> Column:
        return (y["place"]["share"] > x["place"]["share"]) | (
            (y["place"]["share"] == x["place"]["share"]) & (y["length"] > x["length"]))

    return F.filter(found, lambda x: F.exists(x["place"]["starts"], lambda start: ~F.exists(
        found, lambda y: better(y, x) & meets(x, start, y))))


def similar_blocks(docs: DataFrame, frequencies: dict[str, int], statements: tuple[tuple[str, str], ...],
                   threshold: float) -> DataFrame:
    """(doc_id, label, containment) for every statement that a block holds enough of."""
    sets = statement_sets(statements, threshold)

    def ordered(words: list[str]) -> list[str]:
        return sorted(words, key=lambda x: (frequencies.get(x, 0), x))

    order = F.array(*[F.lit(x) for x in ordered(known_words(statements))])
    prefixes = [(word, i, k, len(words), need) for k, (_, words, need) in enumerate(sets)
                for i, word in enumerate(ordered(words)[:len(words) - need + 1])]
    postings = docs.sparkSession.createDataFrame(
        prefixes, "word string, place int, statement int, n_statement int, need int")
    rare_words = sorted({p[0] for p in prefixes})
    rare = F.array(*[F.lit(x) for x in rare_words])
    blocks = text_blocks(docs, statements, rare_words)
    found = (blocks.select("doc_id", "at", "run", F.array_intersect(order, F.col("run")).alias("block"))
             .select("doc_id", "at", "run", "block", F.explode(F.array_intersect("block", rare)).alias("word"))
             .join(F.broadcast(postings), "word"))
    left = F.least(F.size("block") - F.array_position("block", F.col("word")), F.col("n_statement") - F.col("place") - 1)
    found = found.where((F.size("block") >= F.col("need")) & (F.col("place") + 1 + left >= F.col("need")))
    texts = F.array(*[F.array(*[F.lit(x) for x in words]) for _, words, _ in sets])
    labels = F.array(*[F.lit(label) for label, _, _ in sets])
    lengths = F.array(*[F.lit(len(text.split(" "))) for text, _ in statements])
    words = F.get(texts, F.col("statement"))
    shared = F.size(F.array_intersect(F.col("block"), words))
    length = F.get(lengths, F.col("statement"))
    # A block has at most one entry per statement, so the sets stay small.
    held = found.where(shared >= F.col("need")).groupBy("doc_id", "at").agg(F.collect_set(F.struct(
        F.get(labels, F.col("statement")).alias("label"), (shared / F.col("n_statement")).alias("containment"),
        length.alias("length"), best_places("run", words, length).alias("place"))).alias("found"))
    return held.select("doc_id", F.explode(without_overlaps("found")).alias("f")).select(
        "doc_id", "f.label", "f.containment")


def find_licenses(docs: DataFrame, statements: tuple[tuple[str, str], ...] = STATEMENTS,
                  phrases: dict[str, str] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """License findings for every row of ``docs`` (doc_id, text).

    ``base_labels`` come from the phrases; ``labels`` add those of the similar
    blocks. ``score`` is 1 for a phrase, else the best containment, else 0.
    The scan is written once, without texts. It gives the word frequencies, whose
    number the statements fix, and with them the statements' rarest words. Only
    texts with such a word are cut into blocks.
    """
    scanned = written(scan_documents(docs, statements, phrases or PHRASES), "license-scan")
    counts = scanned.select(F.explode("known").alias("word")).groupBy("word").count()
    frequencies = {r["word"]: r["count"] for r in counts.collect()}
    similar = similar_blocks(docs, frequencies, statements, threshold).groupBy(F.col("doc_id").alias("found_in")).agg(
        F.collect_set("label").alias("similar"), F.max("containment").alias("containment"))
    joined = scanned.join(similar, F.col("doc_id") == F.col("found_in"), "left")
    base = F.array_sort(F.array_distinct("places.label"))
    both = F.array_sort(F.array_union(base, F.coalesce("similar", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.at").cast("bigint").alias("first_word"),
        F.array_max("places.at").cast("bigint").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find license statements in every document, to keep track of what may be trained on."""
    return find_licenses(read_corpus(spark, base_dir).select("doc_id", "text"))
