"""Full-text search on names: stored words, word postings and searches.

A name's words are :func:`larder.functions.text.words`. Searches match whole
words only. Two ways answer the same question: scanning the names (computing
or reading the stored words) and probing a postings table of (word, id) pairs
written sorted by word, so that Parquet min/max statistics let a probe skip
every row group that cannot hold the words sought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.functions.text import nfc, normalize_term, words


def add_lexemes(df: DataFrame, col: str = "name", out: str = "name_lexeme") -> DataFrame:
    """Add a stored column with the distinct, sorted words of ``col``."""
    return df.withColumn(out, words(col))


def search_term(df: DataFrame, col: str, term: str) -> DataFrame:
    """Rows whose ``col`` holds ``term`` as a whole word (words computed per row)."""
    return df.where(F.array_contains(words(col), F.lit(normalize_term(term))))


def search_any(df: DataFrame, lexeme_col: str, terms: list[str]) -> DataFrame:
    """Rows whose stored words include at least one of ``terms``."""
    wanted = F.array(*[F.lit(normalize_term(t)) for t in terms])
    return df.where(F.arrays_overlap(F.col(lexeme_col), wanted))


def build_postings(df: DataFrame, key: str = "id", col: str = "name") -> DataFrame:
    """One row per distinct (word, key) pair of ``col``; null text gives no rows."""
    return (df.select(F.explode(words(col)).alias("lexeme"), F.col(key).alias(key))
            .distinct())


def write_postings(postings: DataFrame, path: str, key: str = "id") -> None:
    """Write postings range-partitioned and sorted by word, then key.

    The range boundaries fall on (word, key), so a word found in a large share
    of the rows is split over several files instead of landing in one task.
    """
    (postings.repartitionByRange("lexeme", key)
     .sortWithinPartitions("lexeme", key)
     .write.mode("errorifexists").parquet(path))


def search_postings(df: DataFrame, postings: DataFrame, terms: list[str], key: str = "id") -> DataFrame:
    """Rows of ``df`` with a posting for at least one of ``terms``; each row once."""
    wanted = [normalize_term(t) for t in terms]
    hits = postings.where(F.col("lexeme").isin(wanted)).select(F.col(key).alias("_hit")).distinct()
    return df.join(hits, df[key] == hits["_hit"], "left_semi")


def dictionary(word_forms: DataFrame) -> DataFrame:
    """(word, stems): the stems of every form, each once; none for a stop word.

    Forms are compared like the words of names, in lower case and composed
    Unicode. A form entered with several stems has them all; a null stem adds none.
    """
    return word_forms.where(F.col("form").isNotNull()).groupBy(F.lower(nfc("form")).alias("word")).agg(
        F.collect_set("stem").alias("stems"))


def normalize_lexemes(df: DataFrame, key: str, col: str, word_forms: DataFrame) -> DataFrame:
    """(key, lexemes): the words of ``col`` as a sorted list of different stems.

    ``word_forms`` is a dictionary of (form, stem) rows: a word stands for all
    stems of its form, a stop word for nothing and a word that the dictionary
    lacks for itself. A row whose words are all stop words has an empty list, and
    a null text gives null. Words are looked up once however many rows have them.
    """
    named = df.select(key, F.col(col).isNull().alias("_null"), words(col).alias("_words"))
    found = named.select(key, "_null", F.explode_outer("_words").alias("word")).join(dictionary(word_forms), "word", "left")
    stems = F.when(F.col("word").isNotNull(), F.coalesce("stems", F.array("word")))
    grouped = found.groupBy(key).agg(F.max("_null").alias("_null"), F.array_sort(F.array_distinct(
        F.flatten(F.collect_list(stems)))).alias("lexemes"))
    return grouped.select(key, F.when(~F.col("_null"), F.col("lexemes")).alias("lexemes"))


def dishes_in_reviews(feedback: DataFrame, basket: DataFrame, meal: DataFrame, word_forms: DataFrame) -> DataFrame:
    """(orderid, mealid, stems, orderrating, text): the ordered meals that a review speaks of.

    A review speaks of a meal of its order if its text and the meal's name have a
    stem in common; ``stems`` lists those. ``feedback`` must hold each order once.
    """
    reviews = feedback.where(F.col("text").isNotNull())
    said = normalize_lexemes(reviews, "orderid", "text", word_forms).withColumnRenamed("lexemes", "_said")
    named = normalize_lexemes(meal.where(F.col("name").isNotNull()), "id", "name", word_forms).select(
        F.col("id").alias("mealid"), F.col("lexemes").alias("_named"))
    ordered = basket.select("orderid", "mealid").distinct()
    both = ordered.join(said, "orderid").join(named, "mealid").select(
        "orderid", "mealid", F.array_sort(F.array_intersect("_said", "_named")).alias("stems")).where(F.size("stems") > 0)
    return both.join(reviews.select("orderid", "orderrating", "text"), "orderid")
