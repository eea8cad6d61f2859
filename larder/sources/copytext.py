"""Delimited text in the copy text format: export and import without loss.

The format has no quoting and no header. Null is written ``\\N``. Inside text
values a backslash is written ``\\\\``, the delimiter ``\\`` followed by the
delimiter, a newline ``\\n``, a carriage return ``\\r`` and a tab ``\\t``; every
other character, outer spaces included, is kept. Floats are written as the
shortest decimal that reads back to the same value, without exponent or a
trailing ``.0``; booleans as ``t`` or ``f``; timestamps as
``yyyy-MM-dd HH:mm:ss[.ffffff]``.

Both directions are column expressions: executors write and read the part
files in parallel, and no line passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from larder.functions.numbers import float_text, with_float_text

NULL_MARK = "\\N"

# Escapes of the text format, in the order they are applied on export: the
# backslash first, so that escapes added later are not escaped again.
_CONTROL_ESCAPES = (("\n", "n"), ("\r", "r"), ("\t", "t"))


def _java_regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in "\\.[]{}()*+-?^$|" else ch for ch in text)


def escape_text(col: Column, delimiter: str = ",") -> Column:
    """Escape a text value for the format (backslash first, then delimiter and controls)."""
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    if delimiter not in ("\n", "\r", "\t"):
        out = F.replace(out, F.lit(delimiter), F.lit("\\" + delimiter))
    for raw, code in _CONTROL_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit("\\" + code))
    return out


def field_text(col: str, dtype: T.DataType, delimiter: str) -> Column:
    """One value as its field text, ``\\N`` for null."""
    c = F.col(col)
    if isinstance(dtype, T.StringType):
        text = escape_text(c, delimiter)
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = float_text(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("t")).when(~c, F.lit("f"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # A cast keeps local times as they are; date_format would move them through the session's time zone.
        text = c.cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def to_lines(df: DataFrame, delimiter: str = ",") -> DataFrame:
    """One ``line`` per row: the row's fields in column order, joined by ``delimiter``."""
    staged, fields = df, []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            staged = with_float_text(staged, f.name, f"_float_text_{i}")
            fields.append(F.coalesce(F.col(f"_float_text_{i}"), F.lit(NULL_MARK)))
        else:
            fields.append(field_text(f.name, f.dataType, delimiter))
    return staged.select(F.concat_ws(delimiter, *fields).alias("line"))


def export_text(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """``COPY t TO path``: write the rows as text lines into a new folder ``path``."""
    to_lines(df, delimiter).write.mode("errorifexists").text(path)


def unescape_text(col: Column, delimiter: str = ",") -> Column:
    """Undo :func:`escape_text`. Escapes are paired left to right: the text is split on
    escaped backslashes, the other escapes are undone in each piece, and the pieces
    are joined with single backslashes."""
    pieces = F.split(col, r"\\\\", -1)

    def undo(piece: Column) -> Column:
        out = piece
        for raw, code in _CONTROL_ESCAPES:
            out = F.replace(out, F.lit("\\" + code), F.lit(raw))
        if delimiter not in ("\n", "\r", "\t"):
            out = F.replace(out, F.lit("\\" + delimiter), F.lit(delimiter))
        return out

    return F.array_join(F.transform(pieces, undo), "\\")


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """The escaped fields of a line: split at delimiters not preceded by an escaping backslash."""
    d = _java_regex_literal(delimiter)
    pattern = rf"((?:[^{d}\\]++|\\.)*+){d}"
    return F.regexp_extract_all(F.concat(line, F.lit(delimiter)), F.lit(pattern), 1)


def parse_lines(lines: DataFrame, schema: T.StructType, delimiter: str = ",",
                line_col: str = "line") -> DataFrame:
    """Typed rows from text lines: ``\\N`` becomes null, escapes are undone, values cast."""
    fields = lines.select(split_fields(F.col(line_col), delimiter).alias("_f"))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        value = F.when(raw == F.lit(NULL_MARK), F.lit(None).cast("string"))
        if isinstance(f.dataType, T.StringType):
            value = value.otherwise(unescape_text(raw, delimiter))
        elif isinstance(f.dataType, T.BooleanType):
            value = value.otherwise(raw)
            cols.append(F.when(value == "t", True).when(value == "f", False).alias(f.name))
            continue
        else:
            value = value.otherwise(raw)
        cols.append(value.cast(f.dataType).alias(f.name))
    return fields.select(*cols)


def import_text(spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",") -> DataFrame:
    """``COPY t FROM path``: a typed table from text lines, keeping the given values (ids too)."""
    return parse_lines(spark.read.text(path).withColumnRenamed("value", "line"), schema, delimiter)


def lines_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line): every line of the text files under ``path``, numbered from 1 in file order.

    Files are taken in path order and lines in their order within a file. Each
    file split is counted once; one row per split (not per line) reaches the
    driver to compute the split offsets, and lines are numbered in place
    without a shuffle.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"))
    splits = (raw.groupBy("_file", "_block")
              .agg(F.min("_mono").alias("_first"), F.count("*").alias("_n"))
              .collect())
    rows, running = [], 0
    for r in sorted(splits, key=lambda r: (r["_file"], r["_block"])):
        rows.append((r["_file"], r["_block"], r["_first"], running))
        running += r["_n"]
    offsets = spark.createDataFrame(rows, "_file string, _block bigint, _first bigint, _offset bigint")
    joined = raw.join(F.broadcast(offsets), ["_file", "_block"], "inner")
    return joined.select((F.col("_offset") + F.col("_mono") - F.col("_first") + 1).alias("line_no"), "line")


def import_columns(spark: SparkSession, path: str, schema: T.StructType, cols: list[str],
                   key: str = "id", start: int = 1) -> DataFrame:
    """``COPY t(cols) FROM path``: load only ``cols`` and generate ``key`` in file order.

    The generated key starts at ``start``; other columns of ``schema`` are null.
    """
    numbered = lines_in_file_order(spark, path)
    sub = T.StructType([schema[c] for c in cols])
    parsed = numbered.select("line_no", split_fields(F.col("line"), "\t").alias("_f"))
    values = []
    for i, f in enumerate(sub.fields):
        raw = F.get(F.col("_f"), i)
        v = F.when(raw == F.lit(NULL_MARK), F.lit(None).cast("string"))
        v = v.otherwise(unescape_text(raw, "\t") if isinstance(f.dataType, T.StringType) else raw)
        values.append(v.cast(f.dataType).alias(f.name))
    out = parsed.select((F.col("line_no") + (start - 1)).cast(schema[key].dataType).alias(key), *values)
    return out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])
