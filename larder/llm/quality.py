"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one failure bit per rule, so that a policy (a set of rules) is applied, and
its rules are compared, by bitwise arithmetic on the ledger without reading a
text again.

A null or empty text has no words and fails ``few_words``. Rows are judged one
by one: repeated ids or texts get equal verdicts, and an empty table gives an
empty ledger. Other columns of the input are left alone, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.common import free_name, read_corpus, shingle_hashes, spaced_words

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A rule and the SQL condition, over the measurements, under which a text fails it."""

    name: str
    fails: str


# A rule's place in this tuple is its bit. New rules go to the end, so that stored ledgers stay valid.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"),
)
BASE = ("few_words", "repeated_words")
# Policies by version: the rules that reject a document.
POLICIES = {"1": BASE, "2": tuple(r.name for r in RULES)}


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {r.name: 1 << i for i, r in enumerate(RULES)}
    return sum(places[name] for name in set(rules))


def repeated_places(hashes: Column, size: int) -> Column:
    """How many words lie in a run of ``size`` words whose hash occurs twice or more in the array ``hashes``."""
    placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

    def count(rows: Column) -> Column:
        again = F.filter(rows, lambda x, i: ((i > 0) & (x["hash"] == F.get(rows, i - 1)["hash"]))
                         | F.coalesce(x["hash"] == F.get(rows, i + 1)["hash"], F.lit(False)))
        return F.size(F.array_distinct(F.flatten(
            F.transform(again, lambda x: F.array(*[x["at"] + k for k in range(size)])))))

    # The sorted rows become a lambda's variable, so that they are sorted once and not at every use.
    return F.get(F.transform(F.array(placed), count), F.lit(0))


def with_ledger(docs: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """Add a struct column ``into`` with the measurements and ``failed``, the bits of the failed rules.

    Words are runs of characters other than white space. ``n_repeat_words``
    counts the words inside any run of three words that the text holds more
    than once; such runs are found by sorting the text's own three-word hashes.
    """
    words, grams, lines = (free_name(docs, f"{into}_{x}") for x in ("words", "grams", "lines"))
    body = F.coalesce(F.col(text), F.lit(""))
    w, g, rows = F.col(words), F.col(grams), F.col(lines)
    steps = docs.withColumns({
        words: spaced_words(text),
        lines: F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    steps = steps.withColumn(grams, shingle_hashes(words, 3))
    covered = F.when(F.size(F.array_distinct(g)) < F.size(g), repeated_places(g, 3)).otherwise(0)
    unmarked = body
    for symbol in SYMBOLS:
        unmarked = F.replace(unmarked, F.lit(symbol), F.lit(""))
    measures = {
        "n_words": F.size(w), "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.length(body) - F.length(unmarked), "n_lines": F.size(rows),
        "n_dup_lines": F.size(rows) - F.size(F.array_distinct(rows)), "n_repeat_words": covered}
    measured = steps.withColumn(into, F.struct(*[measures[m].cast("bigint").alias(m) for m in MEASURES]))
    return measured.withColumn(into, F.col(into).withField("failed", failed_bits(into))).drop(words, grams, lines)


def failed_bits(measures: str) -> Column:
    """The failure bits of all rules, from the struct column ``measures``."""
    def condition(rule: Rule) -> Column:
        text = rule.fails
        for m in MEASURES:
            text = text.replace(m, f"`{measures}`.{m}")
        return F.expr(text)

    bits = F.lit(0).cast("bigint")
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(condition(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def passes(failed: Column, rules: tuple[str, ...]) -> Column:
    """True where none of the named rules failed."""
    return failed.bitwiseAND(F.lit(policy_mask(rules)).cast("bigint")) == 0


def keep_good(docs: DataFrame, version: str = "2", text: str = "text") -> DataFrame:
    """The documents that the policy ``version`` accepts, with their columns unchanged."""
    into, good = free_name(docs, "ledger"), free_name(docs, "good")
    judged = with_ledger(docs, text, into)
    # A plain filter would be moved below the measurements, and split a text again for every word of it.
    # Spark does not move one on an exploded column.
    return judged.withColumn(good, F.explode(F.array(passes(F.col(into)["failed"], POLICIES[version])))).where(
        F.col(good)).drop(into, good)


def ablation(ledger: DataFrame, rules: tuple[str, ...], failed: str = "failed") -> DataFrame:
    """(rule, rejected, rejected_alone) for each named rule of a policy.

    ``rejected_alone`` counts the documents that only this rule rejects: those
    a policy without it would let through. One partial aggregate over the bits.
    """
    bits = F.col(failed).bitwiseAND(F.lit(policy_mask(rules)).cast("bigint"))
    counts = ledger.groupBy(bits.alias("bits")).count()
    rows = [F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,))).cast("bigint").alias("bit"))
            for name in rules]
    return counts.withColumn("r", F.explode(F.array(*rows))).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_alone"))


def quality_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by the quality rules: its measurements, failure bits and verdict."""
    docs = read_corpus(spark, base_dir).select("doc_id", "text")
    failed = F.col("ledger.failed")
    return with_ledger(docs).select(
        "doc_id", *[f"ledger.{m}" for m in MEASURES], failed.alias("failed_rules"),
        (~passes(failed, BASE)).alias("base_failed"), passes(failed, POLICIES["2"]).alias("kept"))
