"""Find benchmark items inside training documents.

A document leaks an item if a window of the item's own length, in words, is at
least 0.8 similar to it: the weighted Jaccard similarity of their five-word
shingles, where a shingle weighs as often as it occurs.

1. Windows of an item's length are cut where a five-word shingle of the item
   stands in a text, aligned so that the shingle has the same place in both.
   Any window that is similar enough has one, so none is missed.
2. Window and item get a 64-bit SimHash of their words. It is split into
   ``RADIUS + 1`` blocks. Two fingerprints within the radius differ in at most
   ``RADIUS`` bits, so at least one block is equal; an index of the items by
   length, block and value finds all of them.
3. The similarity of each remaining pair is computed exactly.

Words are compared in lower case without punctuation. Items with fewer than five
words cannot be found, and null or empty texts hold none. Rows with equal ids are
one document. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.common import folded_words, read_corpus, shingle_hashes, written

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
# The benchmark's shingles are broadcast up to this number of rows; beyond it Spark shuffles both sides.
MAX_BROADCAST = 2_000_000


def simhash(words: Column) -> Column:
    """The 64-bit SimHash of an array of words: each bit is set where most of the words' hashes have it."""
    def fingerprint(hashes: Column) -> Column:
        def bit(k: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, k).cast("int"))
            return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), k)) \
                    .otherwise(F.lit(0).cast("bigint"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda x, k: x.bitwiseOR(bit(k)))

    return F.get(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), fingerprint), F.lit(0))


def fingerprint_blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint, each with its number in the higher bits."""
    mask = (1 << BLOCK_BITS) - 1
    return F.array(*[F.shiftrightunsigned(fingerprint, BLOCK_BITS * i).bitwiseAND(F.lit(mask)).cast("int")
                     + (i << BLOCK_BITS) for i in range(RADIUS + 1)])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays as bags: shared copies over all copies."""
    def copies(bag: Column, x: Column) -> Column:
        return F.size(F.filter(bag, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(copies(a, x), copies(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_leaks(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
               text: str = "text") -> DataFrame:
    """(doc_id, item_id, first_word, n_words, distance, similarity) for every leaked item.

    ``first_word`` counts from 0. One row per document, item and place.
    """
    items = items.select(F.col(item_key).alias("item_id"), folded_words(text).alias("item_words"))
    items = items.where(F.size("item_words") >= SHINGLE).select(
        "item_id", "item_words", F.size("item_words").alias("n_words"), simhash(F.col("item_words")).alias("item_print"))
    items = written(items.withColumn("item_shingles", shingle_hashes("item_words", SHINGLE)), "benchmark-items")
    parts = items.select("item_id", "n_words", F.posexplode("item_shingles").alias("item_at", "item_shingle"))
    n_parts = items.agg(F.coalesce(F.sum(F.size("item_shingles")), F.lit(0))).first()[0]
    if n_parts <= MAX_BROADCAST:
        parts = F.broadcast(parts)

    docs = docs.select(F.col(doc_key).alias("doc_id"), F.col(text).alias("text"))
    texts = docs.select("doc_id", folded_words("text").alias("words"))
    shingles = texts.select("doc_id", F.posexplode(shingle_hashes("words", SHINGLE)).alias("at", "shingle"))
    starts = written(shingles.join(parts, F.col("shingle") == F.col("item_shingle")).select(
        F.col("doc_id").alias("in_doc"), (F.col("at") - F.col("item_at")).alias("start"), "n_words").distinct(), "leak-windows")
    places = starts.groupBy("in_doc").agg(F.collect_list(F.struct("start", "n_words")).alias("places"))
    windows = docs.join(places, F.col("doc_id").eqNullSafe(F.col("in_doc"))).select(
        F.col("in_doc").alias("doc_id"), "places", folded_words("text").alias("words"))
    first = F.greatest(F.col("p.start"), F.lit(0))
    windows = windows.select("doc_id", F.explode("places").alias("p"), "words").select(
        "doc_id", first.alias("first_word"), F.col("p.n_words").alias("size"),
        F.slice("words", first + 1, F.col("p.n_words") + F.least(F.col("p.start"), F.lit(0))).alias("window"))
    windows = windows.where(F.size("window") >= SHINGLE).withColumn("print", simhash(F.col("window")))

    index = items.withColumn("item_block", F.explode(fingerprint_blocks("item_print")))
    near = windows.withColumn("block", F.explode(fingerprint_blocks("print"))).join(
        index, (F.col("size") == F.col("n_words")) & (F.col("block") == F.col("item_block")))
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    near = near.where(distance <= RADIUS).withColumn("shingles", shingle_hashes("window", SHINGLE))
    return near.select(
        "doc_id", "item_id", "first_word", F.size("window").alias("n_words"), distance.alias("distance"),
        weighted_similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity")
    ).where(F.col("similarity") >= SIMILARITY).distinct()


def without_leaks(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
                  text: str = "text") -> DataFrame:
    """The documents that leak no item, with their columns unchanged."""
    leaks = written(find_leaks(docs, items, doc_key, item_key, text).select(F.col("doc_id").alias("leaks")).distinct(), "leaks")
    return docs.join(leaks, docs[doc_key].eqNullSafe(leaks["leaks"]), "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the documents that hold text of benchmark items, which would spoil later evaluations."""
    return find_leaks(read_corpus(spark, base_dir).select("doc_id", "text"), read_corpus(spark, base_dir, "benchmark"))
