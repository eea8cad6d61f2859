"""Numeric expressions: half-even rounding and exact text forms of numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str) -> Column:
    """Round to the nearest integer, exact halves to the even neighbour (4.5 gives 4)."""
    return F.bround(_c(col), 0).cast("int")


def round_half_away(col: Column | str, scale: int) -> Column:
    """Round to ``scale`` places, halves away from zero."""
    return F.round(_c(col), scale)


def float_text(col: Column | str) -> Column:
    """A float as the shortest decimal that reads back to the same value.

    No exponent and no trailing ``.0``: 5 gives ``5``, 4.5 gives ``4.5`` and
    1e-05 gives ``0.00001``. Java prints the shortest digits in scientific form
    outside [1e-3, 1e7); the digits are shifted into plain form here.
    """
    s = _c(col).cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2),
                      F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", ""))
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    n = F.length(digits)
    plain_big = F.when(n <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(
        F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2)))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, plain_big).otherwise(plain_small))
    direct = F.regexp_replace(s, r"\.0$", "")
    return (F.when(_c(col).isNull(), F.lit(None).cast("string"))
             .when(s.contains("E"), plain)
             .otherwise(direct))


def with_float_text(df: DataFrame, src: str, out: str) -> DataFrame:
    """``df`` with column ``out`` holding :func:`float_text` of float column ``src``.

    The same text, computed in steps: the mantissa digits and the exponent are
    columns of their own, so the plan refers to them instead of repeating the
    expressions that extract them, which keeps generated code small.
    """
    s, digits, exp, neg = (f"_{out}_{part}" for part in ("s", "digits", "exp", "neg"))
    parts = F.split(F.col(s), "E")
    staged = (df.withColumn(s, F.col(src).cast("string"))
                .withColumn(exp, F.get(parts, 1).try_cast("int"))
                .withColumn(neg, F.startswith(F.col(s), F.lit("-")))
                .withColumn(digits, F.regexp_replace(F.regexp_replace(F.get(parts, 0), r"[-.]", ""), "0+$", "")))
    d, e = F.col(digits), F.col(exp)
    sign = F.when(F.col(neg), F.lit("-")).otherwise(F.lit(""))
    big = F.when(F.length(d) <= e + 1, F.rpad(d, e + 1, "0")).otherwise(
        F.concat(F.substr(d, F.lit(1), e + 1), F.lit("."), F.substr(d, e + 2)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    text = (F.when(e.isNull(), F.regexp_replace(F.col(s), r"\.0$", ""))
             .otherwise(F.concat(sign, F.when(e >= 0, big).otherwise(small))))
    return staged.withColumn(out, text).drop(s, digits, exp, neg)
