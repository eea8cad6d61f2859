"""Column profiles: rows, nulls, distinct values, minimum and maximum per column.

Every table is scanned once into a long frame of typed, order-keeping value
keys, from which rows, nulls, distinct values and extremes are aggregated.
Minimum and maximum follow the column's own order and are returned as text:
integers and decimals plainly (decimals with their scale), floats as the
shortest decimal that reads back to the same value, timestamps as
``yyyy-MM-dd HH:mm:ss``, booleans as ``false`` / ``true`` and strings
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from larder.functions.numbers import float_text, with_float_text
from larder.operators.relations import tasks_for

# log2 of the HyperLogLog sketch size for approximate distinct counts: 2^14
# buckets give a relative standard error of about 0.8%, well inside 5%.
SKETCH_LG_K = 14


def value_text(col: Column, dtype: T.DataType) -> Column:
    """A value of ``dtype`` as profile text."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float_text(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def _family(dtype: T.DataType) -> str | None:
    """How a column travels in the long frame: as a long, a double or text; None for other types."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "integer"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.TimestampNTZType):
        return "local_timestamp"
    if isinstance(dtype, T.TimestampType):
        return "timestamp"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.DecimalType) and dtype.precision <= 18:
        return "decimal"
    if isinstance(dtype, T.FloatType):
        return "float"
    if isinstance(dtype, T.DoubleType):
        return "double"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    return None


def value_key(col: Column, dtype: T.DataType) -> tuple[Column, Column, Column]:
    """(number, real, text): a key equal for two values exactly when they are the same value.

    The key keeps the column's order: integers, booleans, dates, timestamps
    and decimals of up to 18 digits become a long (decimals unscaled), floats
    a double with zero and negative zero made one value, strings stay text.
    Other types become text, which serves distinct counts but not order.
    """
    no_number, no_real, no_text = F.lit(None).cast("bigint"), F.lit(None).cast("double"), F.lit(None).cast("string")
    family = _family(dtype)
    if family in ("integer", "boolean"):
        return col.cast("bigint"), no_real, no_text
    if family == "timestamp":
        return F.unix_micros(col), no_real, no_text
    if family == "local_timestamp":
        # Wall-clock microseconds since 1970-01-01 00:00, independent of the
        # session time zone.
        of_day = ((F.hour(col) * 3600 + F.minute(col) * 60).cast("bigint") * _MICROS_PER_SECOND
                  + (F.date_part(F.lit("SECOND"), col) * _MICROS_PER_SECOND).cast("bigint"))
        return F.unix_date(col.cast("date")).cast("bigint") * _MICROS_PER_DAY + of_day, no_real, no_text
    if family == "date":
        return F.unix_date(col).cast("bigint"), no_real, no_text
    if family == "decimal":
        return (col * F.lit(10 ** dtype.scale)).cast("bigint"), no_real, no_text
    if family in ("float", "double"):
        return no_number, F.when(col == 0, F.lit(0.0)).otherwise(col.cast("double")), no_text
    if family == "text":
        return no_number, no_real, col.cast("string")
    if isinstance(dtype, T.BinaryType):
        return no_number, no_real, F.base64(col)
    return no_number, no_real, col.cast("string")


_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _floor_div(n: Column, d: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return F.floor(n.cast("decimal(20,0)") / F.lit(d).cast("decimal(20,0)")).cast("bigint")


def _local_timestamp_text(n: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00 as ``yyyy-MM-dd HH:mm:ss``."""
    days = _floor_div(n, _MICROS_PER_DAY)
    seconds = _floor_div(n - days * _MICROS_PER_DAY, _MICROS_PER_SECOND)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "),
                    two(_floor_div(seconds, 3600)), F.lit(":"), two(_floor_div(seconds % 3600, 60)), F.lit(":"),
                    two(seconds % 60))


def _entries(df: DataFrame, t: int) -> DataFrame:
    """(t, k, number, real, text): one entry per non-null value of every column, plus one per row (k = -1)."""
    items = [F.struct(F.lit(-1).alias("k"), F.lit(None).cast("bigint").alias("number"),
                      F.lit(None).cast("double").alias("real"), F.lit(None).cast("string").alias("text"),
                      F.lit(True).alias("_keep"))]
    for i, f in enumerate(df.schema.fields):
        number, real, text = value_key(F.col(f.name), f.dataType)
        items.append(F.struct(F.lit(i).alias("k"), number.alias("number"), real.alias("real"),
                              text.alias("text"), F.col(f.name).isNotNull().alias("_keep")))
    return (df.select(F.lit(t).alias("t"), F.inline(F.array(*items)))
            .where(F.col("_keep")).drop("_keep"))


def _dealt_out(df: DataFrame) -> DataFrame:
    """``df`` in parts of bounded size, since a task may hold every value of its rows to count the distinct ones.

    A table that fits one part stays as it is read.
    """
    # The keys of a task's share are spread over about four columns that hardly repeat.
    tasks = tasks_for(df.count() * len(df.columns) // 4)
    plain = [f.name for f in df.schema.fields if _family(f.dataType)]
    return df.repartition(tasks, *plain) if tasks > 1 else df


def _decimal_text(number: Column, scale: Column, scales: set[int]) -> Column:
    """An unscaled decimal as text with its scale, for the scales that occur."""
    out = None
    for s in sorted(scales):
        if s == 0:
            text = number.cast("string")
        else:
            # The unscaled digits, padded to at least one digit before the point.
            raw = F.abs(number).cast("string")
            digits = F.when(F.length(raw) <= s, F.lpad(raw, s + 1, "0")).otherwise(raw)
            whole = F.length(digits) - s
            text = F.concat(F.when(number < 0, F.lit("-")).otherwise(F.lit("")),
                            F.substr(digits, F.lit(1), whole), F.lit("."), F.substr(digits, whole + 1))
        out = F.when(scale == s, text) if out is None else out.when(scale == s, text)
    return out


def _extreme_texts(df: DataFrame, scales: set[int]) -> DataFrame:
    """Add ``min_value`` and ``max_value`` from the typed extremes and each column's family."""
    for side in ("lo", "hi"):
        df = (df.withColumn(f"_{side}_float", F.col(f"{side}_real").cast("float"))
                .transform(lambda d, side=side: with_float_text(d, f"_{side}_float", f"_{side}_float_text"))
                .transform(lambda d, side=side: with_float_text(d, f"{side}_real", f"_{side}_double_text")))
    fam = F.col("family")
    outs = []
    for side, name in (("lo", "min_value"), ("hi", "max_value")):
        number = F.col(f"{side}_number")
        text = (F.when(fam == "integer", number.cast("string"))
                 .when(fam == "boolean", F.when(number == 1, F.lit("true")).otherwise(F.lit("false")))
                 .when(fam == "timestamp", F.date_format(F.timestamp_micros(number), "yyyy-MM-dd HH:mm:ss"))
                 .when(fam == "local_timestamp", _local_timestamp_text(number))
                 .when(fam == "date", F.date_from_unix_date(number.cast("int")).cast("string"))
                 .when(fam == "float", F.col(f"_{side}_float_text"))
                 .when(fam == "double", F.col(f"_{side}_double_text"))
                 .when(fam == "text", F.col(f"{side}_text")))
        if scales:
            text = F.when(fam == "decimal", _decimal_text(number, F.col("scale"), scales)).otherwise(text)
        outs.append(F.coalesce(F.col(f"_{side}_other"), text).alias(name))
    return df.select("*", *outs)


def profile_tables(tables: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    """(table, column, rows, nulls, distinct_values, min_value, max_value) for every column of every table.

    Each table is scanned once into one long frame of (table, column, value)
    entries, every value as an order-keeping key, plus one entry per row.
    Exact distinct counts group the entries by value first, with map-side
    combining of a bounded number of rows, on a shuffle keyed by the value as well,
    so no column lands in one task; a second, small aggregate per column then counts the groups and
    takes rows, non-null values, minimum and maximum. The approximate form
    skips the first step and merges one HyperLogLog sketch per column, so only
    sketches cross the network. Columns of types without an order-keeping key
    take their minimum and maximum from a plain aggregate of their own.
    """
    spark = next(iter(tables.values())).sparkSession
    meta, entries, others = [], [], []
    for t, (name, df) in enumerate(tables.items()):
        entries.append(_entries(df if approximate else _dealt_out(df), t))
        odd = []
        for k, f in enumerate(df.schema.fields):
            family = _family(f.dataType)
            scale = f.dataType.scale if family == "decimal" else None
            meta.append((t, k, name, f.name, family or "other", scale))
            if family is None:
                odd.append((k, f))
        if odd:
            aggs = [F.min(f.name).alias(f"_lo{k}") for k, f in odd] + [F.max(f.name).alias(f"_hi{k}") for k, f in odd]
            items = [F.struct(F.lit(k).alias("k"), value_text(F.col(f"_lo{k}"), f.dataType).alias("_lo_other"),
                              value_text(F.col(f"_hi{k}"), f.dataType).alias("_hi_other")) for k, f in odd]
            others.append(df.agg(*aggs).select(F.lit(t).alias("t"), F.inline(F.array(*items))))
    long = _union(entries)
    figures = [F.count("*").alias("_entries"), F.min("number").alias("lo_number"), F.max("number").alias("hi_number"),
               F.min("real").alias("lo_real"), F.max("real").alias("hi_real"),
               F.min("text").alias("lo_text"), F.max("text").alias("hi_text")]
    if approximate:
        key = F.coalesce(F.col("number").cast("string"), F.col("real").cast("string"), F.col("text"))
        per_column = long.groupBy("t", "k").agg(*figures, F.hll_sketch_estimate(
            F.hll_sketch_agg(key, SKETCH_LG_K)).alias("_distinct"))
        per_column = per_column.withColumn("_values", F.col("_entries"))
    else:
        values = long.groupBy("t", "k", "number", "real", "text").agg(F.count("*").alias("_n"))
        per_column = values.groupBy("t", "k").agg(
            F.count("*").alias("_distinct"), F.sum("_n").alias("_values"),
            F.min("number").alias("lo_number"), F.max("number").alias("hi_number"),
            F.min("real").alias("lo_real"), F.max("real").alias("hi_real"),
            F.min("text").alias("lo_text"), F.max("text").alias("hi_text"))
    # Every table has one more line, -1, whose values are its rows.
    meta += [(t, -1, name, None, "rows", None) for t, name in enumerate(tables)]
    columns = spark.createDataFrame(meta, "t int, k int, table string, column string, family string, scale int")
    table_rows = F.max(F.when(F.col("k") == -1, F.col("_values"))).over(Window.partitionBy("t"))
    joined = columns.join(per_column, ["t", "k"], "left").withColumn("rows", table_rows).where("k >= 0")
    if others:
        joined = joined.join(_union(others), ["t", "k"], "left")
    else:
        joined = joined.withColumn("_lo_other", F.lit(None).cast("string")) \
                       .withColumn("_hi_other", F.lit(None).cast("string"))
    scales = {m[5] for m in meta if m[5] is not None}
    out = _extreme_texts(joined, scales)
    return out.select("table", "column",
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      (F.coalesce("rows", F.lit(0)) - F.coalesce("_values", F.lit(0))).cast("bigint").alias("nulls"),
                      F.coalesce("_distinct", F.lit(0)).cast("bigint").alias("distinct_values"),
                      "min_value", "max_value")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def profile_columns(df: DataFrame, table: str, cols: list[str] | None = None,
                    approximate: bool = False) -> DataFrame:
    """(table, column, rows, nulls, distinct_values, min_value, max_value) for each column of one table."""
    return profile_tables({table: df.select(*(cols or df.columns))}, approximate)
