"""Delete runs of lines that an earlier document, or an earlier part of the same one, already has.

Two or more consecutive lines that occur earlier are deleted, and so is a single
long line: one of ``LONG_LINE`` words or more, or of ``LONG_CHARS`` characters or
more, since some scripts put no spaces between words. Two authors hardly write
the same eight words by chance, so such a line is a copy however rare or frequent
it is. Shorter lines, such as "Introduction" or a closing bracket, stay when they
are shared alone. The limits don't depend on the size of the corpus. Lines without
a word are skipped when runs are compared, and kept.

The method is winnowing. A window is a long line, or ``min_lines`` lines of which
one at least is short. In every window the line with the smallest hash is a
fingerprint, so two texts that share a window share its fingerprint. Fingerprints
that occur once are dropped. From each of the others the match is extended both ways: every window that it stands for is compared
with the first place that has the same lines, and windows found earlier are
deleted. Overlapping windows add up to the whole repeated run. No pairs are
built, so the work grows with the number of lines, however often one is repeated.

"Earlier" means a smaller id, then an earlier row among rows with equal ids; a
null id comes first. A null or empty text has no lines. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.common import free_name, read_corpus, written

MIN_LINES = 2
LONG_LINE = 8
LONG_CHARS = 40
HAS_LONG_LINE = rf"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{LONG_LINE - 1}}}[^\x20\x09-\x0D]"


def is_long(line: Column) -> Column:
    """Whether ``line`` is too long to be repeated by chance."""
    return (F.length(F.trim(line)) >= LONG_CHARS) | line.rlike(HAS_LONG_LINE)


def line_hashes(text: str) -> Column:
    """(at, hash, long) for every line of ``text`` that has a word, in order; ``at`` counts all lines from 0."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    placed = F.transform(lines, lambda x, i: F.struct(i.alias("at"), x.alias("line")))
    return F.transform(F.filter(placed, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]")),
                       lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash"),
                                          is_long(x["line"]).alias("long")))


def line_windows(lines: str, min_lines: int) -> Column:
    """Every window of the array column ``lines``: each long line, and each run of ``min_lines`` with a short one.

    Each has its number, its lines' numbers, a hash of its content, and its
    fingerprint: the smallest line hash, with the last place that has it.
    """
    def window(start: Column, length: int) -> Column:
        run = F.slice(lines, start, F.lit(length))
        smallest = F.array_min(F.transform(run, lambda x, i: F.struct(x["hash"].alias("hash"), (-i).alias("back"))))
        return F.struct(start.alias("start"), F.transform(run, lambda x: x["at"]).alias("lines"),
                        F.xxhash64(F.transform(run, lambda x: x["hash"])).alias("content"),
                        smallest["hash"].alias("mark"), (start - smallest["back"]).alias("marked"))

    def mixed(i: Column) -> Column:
        run = F.slice(lines, i + 1, F.lit(min_lines))
        return (F.size(run) == min_lines) & F.exists(run, lambda x: ~x["long"])

    alone = F.transform(lines, lambda x, i: F.when(x["long"], window(i + 1, 1)))
    together = F.transform(lines, lambda x, i: F.when(mixed(i), window(i + 1, min_lines)))
    return F.array_compact(F.concat(alone, together))


def repeated_line_numbers(docs: DataFrame, row: str, key: str, text: str, min_lines: int = MIN_LINES) -> DataFrame:
    """(of_row, repeated) for the rows with repeated lines: the sorted numbers of those lines.

    ``row`` is a column that tells rows with equal ``key`` apart.
    """
    hashed = docs.select(F.col(row).alias("row"), F.col(key).alias("key"), line_hashes(text).alias("lines"))
    rows = written(hashed.select("row", "key", line_windows("lines", min_lines).alias("windows")), "line-windows")

    marks = rows.select(F.explode(F.array_distinct(F.transform(
        "windows", lambda w: F.struct(w["mark"].alias("mark"), w["marked"].alias("at"))))).alias("m"))
    shared = marks.groupBy(F.col("m.mark").alias("shared")).count().where("count > 1").select("shared")
    windows = rows.select("row", "key", F.explode("windows").alias("w")).select(
        F.struct("key", "row", "w.start").alias("place"), "w.lines", "w.content", "w.mark")
    sites = windows.join(shared, F.col("mark") == F.col("shared")).select("place", "lines", "content")
    first = sites.groupBy(F.col("content").alias("same")).agg(
        F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first")
    later = sites.join(first, F.col("content") == F.col("same")).where(F.col("place") > F.col("first"))
    return later.select(F.col("place.row").alias("of_row"), F.explode("lines").alias("line")).groupBy("of_row").agg(
        F.sort_array(F.collect_set("line")).alias("repeated"))


def numbered(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` written once with a fixed number ``row`` per row."""
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                        min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` without the repeated lines; a document of which no word is left goes as a whole.

    All columns keep their names and types, and all but ``text`` their values.
    Documents that had no word before are kept.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    found = repeated_line_numbers(rows, row, key, text, min_lines)
    found = found.select(F.col("of_row").alias(free_name(rows, "of_row")), F.col("repeated").alias(free_name(rows, "repeated")))
    of_row, repeated = found.columns
    joined = rows.join(found, F.col(row) == F.col(of_row), "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(F.col(repeated), i)), "\n")
    kept = F.when(F.col(repeated).isNull(), F.col(text)).otherwise(left)
    return joined.withColumn(text, kept).where(
        F.col(repeated).isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """List for every document the lines that repeat a run of lines from earlier in the corpus."""
    docs = numbered(read_corpus(spark, base_dir).select("doc_id", "text"), "row")
    found = repeated_line_numbers(docs, "row", "doc_id", "text")
    sizes = docs.select("row", "doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    removed = F.coalesce("repeated", F.array().cast("array<int>"))
    return sizes.join(found, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", F.col("n_lines").cast("bigint"), F.size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed_lines"))
