"""Full-text search jobs on locality and menu item names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.operators import search as op
from larder.operators.relations import one_per_key
from larder.session import fresh_path
from larder.sources.tables import read_table, table_path

REGION_TERMS = ("обл", "край")


def add_city_lexemes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city table with a stored column of each name's distinct, sorted words."""
    return op.add_lexemes(read_table(spark, base_dir, "city"))


def search_city_term(spark: SparkSession, base_dir: str, term: str = "край") -> DataFrame:
    """Localities whose name holds ``term`` as a whole word (words computed per row)."""
    return op.search_term(read_table(spark, base_dir, "city"), "name", term).select("id", "name")


def search_city_any(spark: SparkSession, base_dir: str, terms: tuple[str, ...] = REGION_TERMS) -> DataFrame:
    """Localities whose stored name words include any of ``terms``: regions and territories."""
    with_words = add_city_lexemes(spark, base_dir)
    return op.search_any(with_words, "name_lexeme", list(terms)).select("id", "name")


def _write_index(spark: SparkSession, table: DataFrame, label: str) -> DataFrame:
    path = fresh_path(spark, label)
    op.write_postings(op.build_postings(table, "id", "name"), path)
    return spark.read.parquet(path)


def city_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the word-to-city postings table, sorted by word; returns it read back."""
    return _write_index(spark, read_table(spark, base_dir, "city"), "city-postings")


def meal_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the word-to-meal postings table, sorted by word; returns it read back."""
    return _write_index(spark, read_table(spark, base_dir, "meal"), "meal-postings")


def search_city_postings(spark: SparkSession, base_dir: str,
                         terms: tuple[str, ...] = REGION_TERMS) -> DataFrame:
    """The any-word city search answered from the written postings table."""
    city = read_table(spark, base_dir, "city")
    postings = city_search_index(spark, base_dir)
    return op.search_postings(city, postings, list(terms)).select("id", "name")


def search_meal_terms(spark: SparkSession, base_dir: str,
                      terms: tuple[str, ...] = ("лососем", "тыквой")) -> DataFrame:
    """Menu items whose name holds any of ``terms`` as a whole word."""
    meal = op.add_lexemes(read_table(spark, base_dir, "meal"))
    return op.search_any(meal, "name_lexeme", list(terms)).select("id", "name")


def normalize_lexemes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(table, id, lexemes): the name words of cities and meals as stems from the dictionary ``word_form``."""
    names = read_table(spark, base_dir, "city").select(F.struct(F.lit("city").alias("table"), "id").alias("key"), "name") \
        .unionByName(read_table(spark, base_dir, "meal").select(F.struct(F.lit("meal").alias("table"), "id").alias("key"), "name"))
    return op.normalize_lexemes(names, "key", "name", spark.read.parquet(table_path(base_dir, "word_form"))) \
        .select("key.table", "key.id", "lexemes")


def dishes_in_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the ordered dishes each review speaks of, in whatever form their words are written."""
    return op.dishes_in_reviews(one_per_key(read_table(spark, base_dir, "feedback"), "orderid"),
                                read_table(spark, base_dir, "basket"), read_table(spark, base_dir, "meal"),
                                spark.read.parquet(table_path(base_dir, "word_form")))
