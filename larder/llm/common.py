"""Small helpers shared by the corpus operators: table reads, written steps, free column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.session import fresh_path
from larder.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """The Parquet table ``name`` of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    This cuts the lineage: later steps reread the files, also after an executor is lost.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column | str) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged; null becomes empty."""
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), UPPER, UPPER.lower())


def plain_words(text: Column | str) -> Column:
    """The words of ``text``: runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    return F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "")


def folded_words(text: Column | str) -> Column:
    """As :func:`plain_words`, but with the letters of all alphabets in lower case, for comparing texts."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.lower(body), BETWEEN_WORDS), "")


def spaced_words(text: Column | str) -> Column:
    """The runs of characters other than white space in ``text``; none for null."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(body, SPACE), "")


def shingle_hashes(words: str, size: int = 5) -> Column:
    """A 64-bit hash for every run of ``size`` words of the array column ``words``, in text order.

    A text with fewer words has no shingle. ``words`` must be the name of a
    column, so that its array is computed once and then indexed.
    """
    w = F.col(words)
    return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(0))),
                       lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, size)]))


def small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df``, a written table, marked for broadcast if it has at most ``max_rows`` rows.

    A larger one is left as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
