"""Integrity audits: the declared rules of the service's tables, evaluated as jobs.

Spark does not enforce keys, references, lengths or checks on Parquet tables,
so each rule becomes a job that returns its violations:

* row rules (required columns, text lengths, non-negativity checks, value
  domains, convertible promotion text) are column expressions evaluated in one
  scan of the table, the failing rule names exploded per row;
* key rules (primary keys, unique columns, foreign keys) compare whole columns.
  Keys that hardly repeat are dealt out to tasks of bounded size before they are
  counted or looked up, since counting them where they are read would hold nearly all of
  them in memory. References to a small table repeat, so they are counted first.

A row key is the table's primary key as text, parts of a composite key joined
by ``|`` and a null part written ``\\N``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.functions.text import trailing_space_trimmed_length
from larder.functions.timestamps import parse_minute_timestamp
from larder.operators.relations import tasks_for
from larder.schema import PERCENT, TableSpec

NULL_TEXT = "\\N"
# The column that names a rule which a row breaks.
RULE = "broken_rule"

# Decimal text as entered: optional sign, digits, '.' as the decimal point.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Among such texts, those below 0 and those above 1, however many digits they have.
BELOW_ZERO_PATTERN = r"^-[0.]*[1-9]"
ABOVE_ONE_PATTERN = r"^\+?0*([2-9]|1[0-9]|1\.0*[1-9])"


def row_key(spec: TableSpec) -> Column:
    """The primary key as text; composite parts joined by '|', a null part written \\N."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit(NULL_TEXT)) for k in spec.primary_key]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+\z", "")


def text_percent_problem(col: Column) -> Column:
    """Problem of a percent held as text: null, not_a_number, below_zero or above_one.

    Outer white space is ignored. The range is judged on the digits as written,
    so no rounding can bring a value into it.
    """
    s = _strip(col)
    return (F.when(col.isNull(), F.lit("null"))
             .when(~s.rlike(DECIMAL_TEXT_PATTERN), F.lit("not_a_number"))
             .when(s.rlike(BELOW_ZERO_PATTERN), F.lit("below_zero"))
             .when(s.rlike(ABOVE_ONE_PATTERN), F.lit("above_one")))


def price_problem(col: Column) -> Column:
    """Problem of a price: null or below_zero."""
    return F.when(col.isNull(), F.lit("null")).when(col < 0, F.lit("below_zero"))


def percent_problem(col: Column) -> Column:
    """Problem of a fraction: null, below_zero or above_one."""
    return (F.when(col.isNull(), F.lit("null")).when(col < 0, F.lit("below_zero"))
             .when(col > 1, F.lit("above_one")))


def domain_problem(spec: TableSpec, df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if column in spec.price_columns:
        return price_problem(c)
    if isinstance(df.schema[column].dataType, type(PERCENT)):
        return percent_problem(c)
    return text_percent_problem(c)


@dataclass(frozen=True)
class RowRule:
    """A rule judged on one row: ``fails`` is true when the row breaks it."""
    name: str
    column: str | None
    fails: Column


def row_rules(spec: TableSpec, df: DataFrame) -> list[RowRule]:
    """Every row-level rule of ``spec``, named as the integrity report names them."""
    rules: list[RowRule] = []
    for c in spec.not_null_columns:
        rules.append(RowRule(f"not_null:{c}", c, F.col(c).isNull()))
    for c, n in spec.lengths:
        rules.append(RowRule(f"length:{c}", c, F.coalesce(trailing_space_trimmed_length(c) > n, F.lit(False))))
    for c in spec.nonnegative:
        rules.append(RowRule(spec.check_rule(c), c, F.coalesce(F.col(c) < 0, F.lit(False))))
    for c in (*spec.price_columns, *spec.percent_columns):
        rules.append(RowRule(f"domain:{c}", c, domain_problem(spec, df, c).isNotNull()))
    return rules


def _with_table(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table"), "*")


def audit_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table, column, row_key, rows): nulls in required columns, counted per row key."""
    failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                                        for c in spec.not_null_columns]))
    out = (df.select(row_key(spec).alias("row_key"), F.explode(failing).alias("column"))
           .groupBy("column", "row_key").agg(F.count("*").alias("rows")))
    return _with_table(out, spec.name).select("table", "column", "row_key", "rows")


def audit_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table, column, row_key, length, rows): text longer than its declared limit."""
    if not spec.lengths:
        return None
    items = [F.when(trailing_space_trimmed_length(c) > n,
                    F.struct(F.lit(c).alias("column"), trailing_space_trimmed_length(c).alias("length")))
             for c, n in spec.lengths]
    out = (df.select(row_key(spec).alias("row_key"), F.explode(F.array_compact(F.array(*items))).alias("v"))
           .groupBy(F.col("v.column").alias("column"), "row_key")
           .agg(F.max("v.length").cast("int").alias("length"), F.count("*").alias("rows")))
    return _with_table(out, spec.name).select("table", "column", "row_key", "length", "rows")


def audit_checks(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(rule, row_key, rows): values below zero in non-negative columns; null passes."""
    if not spec.nonnegative:
        return None
    failing = F.array_compact(F.array(*[F.when(F.col(c) < 0, F.lit(spec.check_rule(c)))
                                        for c in spec.nonnegative]))
    return (df.select(row_key(spec).alias("row_key"), F.explode(failing).alias("rule"))
            .groupBy("rule", "row_key").agg(F.count("*").alias("rows"))
            .select("rule", "row_key", "rows"))


def audit_domains(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table, column, row_key, problem, rows): prices below zero or null, fractions outside [0, 1].

    Rows that share a key can have different problems; each problem gets a row of its own.
    """
    cols = (*spec.price_columns, *spec.percent_columns)
    if not cols:
        return None
    items = [F.when(domain_problem(spec, df, c).isNotNull(),
                    F.struct(F.lit(c).alias("column"), domain_problem(spec, df, c).alias("problem")))
             for c in cols]
    out = (df.select(row_key(spec).alias("row_key"), F.explode(F.array_compact(F.array(*items))).alias("v"))
           .groupBy(F.col("v.column").alias("column"), "row_key", F.col("v.problem").alias("problem"))
           .agg(F.count("*").alias("rows")))
    return _with_table(out, spec.name).select("table", "column", "row_key", "problem", "rows")


def key_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per key value, counted with a map-side partial aggregate."""
    return df.groupBy(*cols).agg(F.count("*").alias("rows"))


def rare_key_counts(df: DataFrame, cols: list[str], rows: int | None = None) -> DataFrame:
    """As :func:`key_counts`, for keys that hardly repeat: a task counts only its share of them.

    ``rows`` is the size of ``df``, if known; else ``df`` is read once more to count them.
    """
    return key_counts(df.select(*cols).repartition(tasks_for(df.count() if rows is None else rows), *cols), cols)


def duplicate_or_null_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Primary key values held by more than one row or having a null part, with their row counts."""
    pk = list(spec.primary_key)
    any_null = F.lit(False)
    for k in pk:
        any_null = any_null | F.col(k).isNull()
    return rare_key_counts(df, pk).where((F.col("rows") > 1) | any_null)


def audit_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table, row_key, rows): duplicate or null primary keys."""
    out = duplicate_or_null_keys(df, spec).select(row_key(spec).alias("row_key"), "rows")
    return _with_table(out, spec.name)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with their row counts."""
    return rare_key_counts(df.where(F.col(column).isNotNull()), [column]).where(F.col("rows") > 1)


def audit_unique(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table, column, value, rows): repeated values of unique columns; nulls never collide."""
    parts = [repeated_values(df, c).select(F.lit(spec.name).alias("table"), F.lit(c).alias("column"),
                                           F.col(c).cast("string").alias("value"), "rows")
             for c in spec.unique]
    return _union(parts)


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id",
                  child_rows: int | None = None, parent_rows: int | None = None) -> DataFrame:
    """Non-null values of ``child.column`` that match no ``parent.parent_column``, with row counts.

    References to a large table are looked up first, and only those without a row are counted.
    The tables' sizes are counted where they are not given.
    """
    values = child.where(F.col(column).isNotNull()).select(column)
    keys = parent.select(F.col(parent_column).alias("_pk"))
    parent_rows = parent.count() if parent_rows is None else parent_rows
    same = F.col(column) == F.col("_pk")
    if tasks_for(parent_rows) == 1:
        return key_counts(values, [column]).join(keys, same, "left_anti")
    tasks = tasks_for(max(parent_rows, child.count() if child_rows is None else child_rows))
    return key_counts(values.repartition(tasks, column).join(keys.repartition(tasks, "_pk"), same, "left_anti"), [column])


def audit_foreign_keys(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame | None:
    """(child_table, column, value, rows): references to parent rows that do not exist."""
    parts = [orphan_values(df, fk.column, parents[fk.parent], fk.parent_column)
             .select(F.lit(spec.name).alias("child_table"), F.lit(fk.column).alias("column"),
                     F.col(fk.column).cast("bigint").alias("value"), "rows")
             for fk in spec.foreign_keys]
    return _union(parts)


def _union(parts: list[DataFrame | None]) -> DataFrame | None:
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_all(parts: list[DataFrame | None]) -> DataFrame:
    out = _union(parts)
    if out is None:
        raise ValueError("nothing to union")
    return out



@dataclass(frozen=True)
class _KeyedRule:
    """One rule of the integrity report: the number of the keys that tell its violations, and the table that a reference looks up."""
    table: str
    rule: str
    rid: int
    parent: str | None = None


def _rule_rows(df: DataFrame, spec: TableSpec, has_children: bool, catalog: list[_KeyedRule]) -> DataFrame:
    """(rid, k1, k2, ks, kn): the rows of one table that each rule has to look at.

    Row rules give one row per failing row. The primary key gives every row's
    key, unique columns every non-null value and foreign keys every non-null
    reference. ``rid`` numbers the rule in ``catalog``, which this call extends.
    ``kn`` marks rows that break the rule however few they are: failing rows and
    primary keys with a null part. A primary key that is itself a reference gives
    its keys once for both rules, unless other tables look it up.
    """
    items = []
    no_key, no_text = F.lit(None).cast("bigint"), F.lit(None).cast("string")

    def item(rule, k1, k2, ks, kn, keep, parent=None):
        catalog.append(_KeyedRule(spec.name, rule, len(catalog), parent))
        items.append(F.struct(F.lit(len(catalog) - 1).alias("rid"), k1.alias("k1"), k2.alias("k2"),
                              ks.alias("ks"), kn.alias("kn"), keep.alias("_keep")))

    for r in row_rules(spec, df):
        item(r.name, no_key, no_key, no_text, F.lit(True), r.fails)
    shared = not has_children and any(spec.primary_key == (fk.column,) for fk in spec.foreign_keys)
    if not shared:
        pk = [F.col(k).cast("bigint") for k in spec.primary_key]
        pk_null = F.lit(False)
        for k in spec.primary_key:
            pk_null = pk_null | F.col(k).isNull()
        item("primary_key", pk[0], pk[1] if len(pk) > 1 else no_key, no_text, pk_null, F.lit(True))
    for c in spec.unique:
        item(f"unique:{c}", no_key, no_key, F.col(c).cast("string"), F.lit(False), F.col(c).isNotNull())
    for fk in spec.foreign_keys:
        both = shared and spec.primary_key == (fk.column,)
        item(f"foreign_key:{fk.column}", F.col(fk.column).cast("bigint"), no_key, no_text, F.col(fk.column).isNull(),
             F.lit(True) if both else F.col(fk.column).isNotNull(), fk.parent)
        if both:
            catalog.append(_KeyedRule(spec.name, "primary_key", len(catalog) - 1))
    return df.select(F.inline(F.array(*items))).where(F.col("_keep")).drop("_keep")


def integrity_counts(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """(table, rule, violations) for every rule of every table, zero counts included.

    Each table is scanned once. Its rule rows go into one long frame that is
    counted per (rule, key) with a map-side partial aggregate, so a key held by
    a large share of the rows collapses before the shuffle. Row rules sum
    their counts; primary and unique keys sum the rows of groups holding more
    than one row or a null key part; references are the groups that find no
    primary key group of their parent. Only references, the keys that they look up and
    groups that break a rule move on to that lookup. The rule list (one row per declared
    rule, a size fixed by the schema) is broadcast to tell what each group looks up.
    Parent keys must be the parent's single-column primary key.
    """
    for spec in specs:
        for fk in spec.foreign_keys:
            parent = next(p for p in specs if p.name == fk.parent)
            if tuple(parent.primary_key) != (fk.parent_column,):
                raise ValueError(f"{spec.name}.{fk.column} does not reference {fk.parent}'s primary key")
    parents = {fk.parent for spec in specs for fk in spec.foreign_keys}
    catalog: list[_KeyedRule] = []
    rows = _union([_rule_rows(tables[spec.name], spec, spec.name in parents, catalog) for spec in specs])
    spark = rows.sparkSession
    rules = spark.createDataFrame([(r.rid, r.table, r.rule, r.parent is not None) for r in catalog],
                                  "rid int, table string, rule string, reference boolean")
    # References look up the primary key groups of their parent, all other groups themselves.
    primary = {r.table: r.rid for r in catalog if r.rule == "primary_key"}
    target = {r.rid: r.rid for r in catalog} | {r.rid: primary[r.parent] for r in catalog if r.parent}
    lookups = spark.createDataFrame(
        [(rid, to, to != rid or rid in {primary[p] for p in parents}) for rid, to in target.items()],
        "rid int, target int, needed boolean")
    broken = (F.col("rows") > 1) | F.col("kn")
    groups = (rows.groupBy("rid", "k1", "k2", "ks", "kn").agg(F.count("*").alias("rows"))
              .join(F.broadcast(lookups), "rid").where(F.col("needed") | broken).drop("needed"))
    # A window partition holds at most one row per rule, however many rows share the key.
    found = F.max(F.col("rid") == F.col("target")).over(Window.partitionBy("target", "k1", "k2", "ks"))
    sums = (groups.withColumn("_found", found).groupBy("rid")
            .agg(F.sum(F.when(broken, F.col("rows"))).alias("_broken"),
                 F.sum(F.when(~F.col("_found") & ~F.col("kn"), F.col("rows"))).alias("_missing")))
    violations = F.when(F.col("reference"), F.col("_missing")).otherwise(F.col("_broken"))
    return (rules.join(sums, "rid", "left")
            .select("table", "rule", F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")))


def _key_rules(spec: TableSpec) -> dict[str, list[str]]:
    return ({"primary_key": list(spec.primary_key)} | {f"unique:{c}": [c] for c in spec.unique}
            | {f"foreign_key:{fk.column}": [fk.column] for fk in spec.foreign_keys})


def _key_text(columns: list[str]) -> Column:
    """One text for a key, null if a part of it is null."""
    return F.concat(*[part for c in columns for part in (F.lit("|"), F.col(c).cast("string"))])


def bad_keys(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """(rule, key): repeated primary keys and unique values, and references without a row in ``parents``.

    Keys with a null part are left out. ``df`` is read once per rule, only the key's columns.
    ``sizes`` has the known row counts of ``df`` and its parents by table name; each rule counts
    those that are missing for itself.
    """
    sizes = sizes or {}
    references = {f"foreign_key:{fk.column}": fk for fk in spec.foreign_keys}
    found = []
    for rule, columns in _key_rules(spec).items():
        if rule in references:
            fk = references[rule]
            bad = orphan_values(df, fk.column, parents[fk.parent], fk.parent_column, sizes.get(spec.name), sizes.get(fk.parent))
        else:
            bad = rare_key_counts(df.where(_key_text(columns).isNotNull()), columns, sizes.get(spec.name)).where(F.col("rows") > 1)
        found.append(bad.select(F.lit(rule).alias("rule"), _key_text(columns).alias("key")))
    return union_all(found)


def conversion_rules(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """For promotions, which arrive as text: a rule that the row converts to the declared types."""
    return {"conversion": promocode_conversion_fails(df)} if spec.name == "promocode" else {}


def with_broken_rule(df: DataFrame, spec: TableSpec, bad: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with the name of a rule that each row breaks in the new column ``RULE``, null for good rows.

    A rule on one row is an expression; ``more`` adds some, true for rows that
    break them. A rule on keys needs other rows, so the few bad keys are listed
    first, in one pass over the table: ``bad`` is a written result of
    :func:`bad_keys`. Rows only look themselves up in it, and since Spark knows the size of a
    written table, it broadcasts the list when it is small.
    """
    broken = {rule.name: rule.fails for rule in row_rules(spec, df)} | (more or {})
    out, rules = df.withColumn(RULE, F.coalesce(*[F.when(fails, F.lit(name)) for name, fails in broken.items()])), [F.col(RULE)]
    for i, (rule, columns) in enumerate(_key_rules(spec).items()):
        found = bad.where(F.col("rule") == rule).select(F.col("key").alias(f"_key{i}"), F.col("rule").alias(f"_rule{i}"))
        out = out.join(found, _key_text(columns) == F.col(f"_key{i}"), "left")
        rules.append(F.col(f"_rule{i}"))
    return out.select(*df.columns, F.coalesce(*rules).alias(RULE))


def restrict_delete(deleted: DataFrame, key: str, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``ON DELETE RESTRICT``: keys to delete that child rows still reference.

    Returns (key, child_table, references). Each child is reduced to counts per
    referenced value before it meets the deleted keys.
    """
    keys = deleted.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    parts = []
    for name, (child, col) in children.items():
        counts = key_counts(child.where(F.col(col).isNotNull()).select(col), [col])
        parts.append(counts.join(keys, counts[col] == keys["_k"], "inner")
                     .select(F.col("_k").alias(key), F.lit(name).alias("child_table"),
                             F.col("rows").cast("bigint").alias("references")))
    return union_all(parts)


def restrict_update(key_changes: DataFrame, children: dict[str, tuple[DataFrame, str]],
                    old: str = "old", new: str = "new") -> DataFrame:
    """``ON UPDATE RESTRICT``: changed keys (old differs from new, nulls equal) still referenced."""
    changed = key_changes.where(~F.col(old).eqNullSafe(F.col(new))).select(F.col(old).alias("id"))
    return restrict_delete(changed, "id", children)


def coerce_promocodes(promocode: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert raw promotion rows to their declared types.

    Returns ``(converted, rejected)``. ``discount`` must be decimal text within
    [0, 1] before rounding to four places; the validity bounds must be null or
    ``yyyy-MM-dd HH:mm`` text. ``rejected`` holds the raw row with the name of
    the first failing column.
    """
    discount_ok = text_percent_problem(F.col("discount")).isNull()
    from_ok = F.col("validfrom").isNull() | parse_minute_timestamp("validfrom").isNotNull()
    until_ok = F.col("validuntil").isNull() | parse_minute_timestamp("validuntil").isNotNull()
    failing = (F.when(~discount_ok, F.lit("discount"))
                .when(~from_ok, F.lit("validfrom"))
                .when(~until_ok, F.lit("validuntil")))
    tagged = promocode.withColumn("_failing", failing)
    converted = tagged.where(F.col("_failing").isNull()).select(
        "id", "code", _strip(F.col("discount")).try_cast("decimal(5,4)").alias("discount"), "isactive", "rules",
        parse_minute_timestamp("validfrom").alias("validfrom"),
        parse_minute_timestamp("validuntil").alias("validuntil"), "description")
    rejected = tagged.where(F.col("_failing").isNotNull()).withColumnRenamed("_failing", "failing_column")
    return converted, rejected


def promocode_conversion_fails(promocode: DataFrame) -> Column:
    """True for a raw promotion row that :func:`coerce_promocodes` sets aside."""
    discount_ok = text_percent_problem(F.col("discount")).isNull()
    from_ok = F.col("validfrom").isNull() | parse_minute_timestamp("validfrom").isNotNull()
    until_ok = F.col("validuntil").isNull() | parse_minute_timestamp("validuntil").isNotNull()
    return ~(discount_ok & from_ok & until_ok)
