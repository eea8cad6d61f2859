"""URL filter: explicit rules for hosts and paths, and a learned verdict for all other pages.

The pages that a rule decides are the labelled examples. Gradient-boosted trees
learn from lexical features of their URLs (length, depth, digits, entropy,
parameters and how common the host's last labels are) and judge the pages that
no rule fits.

A null URL, or one without ``://``, has an empty host and path, so no rule fits
and the trees judge its other features. Repeated URLs get equal verdicts. If the
rules give no examples, or only one kind, that kind (else ``allow``) is the
verdict for the rest. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.common import UPPER, read_corpus, written

# (verdict, rule): a rule is a host, for itself and all its subdomains, and the start of a path.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# The trees learn from a random sample of about this many labelled URLs at most.
MAX_EXAMPLES = 50_000
FEATURES = ("length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "secure", "fragment", "suffix_share", "site_share")


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host (after the first ``://``, A-Z in lower case) and the path of the column ``url``."""
    u = F.coalesce(F.col(url), F.lit(""))
    start = F.locate("://", u)
    rest = F.when(start > 0, F.substr(u, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), path


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        of_host, slash, of_path = rule.partition("/")
        inside = (host == of_host) | host.endswith("." + of_host)
        fits.append(F.when(inside & path.startswith(slash + of_path),
                           F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def lexical(pages: DataFrame) -> DataFrame:
    """Add the lexical features of ``url`` that need no other row, and the host's last one and two labels."""
    u = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(u), F.lit(1))

    def count(text: str) -> Column:
        return (F.length(u) - F.length(F.replace(u, F.lit(text), F.lit("")))).cast("double")

    def bits(chars: Column) -> Column:
        def one(c: Column) -> Column:
            share = F.size(F.filter(chars, lambda x: x == c)) / F.size(chars)
            return -share * F.log2(share)
        return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + one(c))

    labels = F.split("host", r"\.")
    return pages.withColumns({
        "length": F.length(u).cast("double"), "host_length": F.length("host").cast("double"),
        "host_labels": F.size(labels).cast("double"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
        "digit_ratio": F.regexp_count(u, F.lit("[0-9]")) / size,
        "entropy": F.get(F.transform(F.array(F.split(u, "")), bits), F.lit(0)),
        "parameters": count("="), "hyphens": count("-"),
        "secure": F.lower(u).startswith("https:").cast("double"), "fragment": u.contains("#").cast("double"),
        "suffix": F.element_at(labels, -1), "site": F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")})


def with_shares(pages: DataFrame) -> DataFrame:
    """Add the share of all pages that have the same suffix and the same site.

    Counts are per key and joined back; a frequent key's rows can be split,
    since the counted side has one row per key.
    """
    n = pages.agg(F.count("*").alias("n_pages"))
    for key in ("suffix", "site"):
        counts = pages.groupBy(F.col(key).alias(f"of_{key}")).agg(F.count("*").alias(f"n_{key}"))
        pages = pages.join(counts, F.col(key) == F.col(f"of_{key}"), "left")
    pages = pages.join(F.broadcast(n))
    return pages.withColumns({f"{k}_share": F.coalesce(F.col(f"n_{k}") / F.col("n_pages"), F.lit(0.0))
                              for k in ("suffix", "site")})


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, max_examples: int = MAX_EXAMPLES,
               trees: int = 20, depth: int = 4) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability) for every row of ``pages`` (page_id, url)."""
    host, path = host_and_path("url")
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = lexical(parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)))
    known = written(with_shares(ruled).select("page_id", "host", "path", "found", *FEATURES), "url-features")

    labelled = known.where(F.col("found").isNotNull()).withColumn(
        "label", (F.col("found.verdict") == "block").cast("double"))
    kinds = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(kinds) < 2:
        only = "block" if 1.0 in kinds else "allow"
        return known.select("page_id", "host", "path", "found.rule",
                            F.coalesce("found.verdict", F.lit(only)).alias("verdict"),
                            F.lit(None).cast("double").alias("block_probability"))
    share = min(1.0, max_examples / sum(kinds.values()))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = vectors.transform(labelled.where(F.rand(7) < share)).select("label", "features").coalesce(8)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, checkpointInterval=-1).fit(examples)
    judged = model.transform(vectors.transform(known))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"),
                         F.get(vector_to_array("probability"), F.lit(1)).alias("block_probability"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide for every crawled page, from its URL alone, whether to use it."""
    return judge_urls(read_corpus(spark, base_dir, "pages").select("page_id", "url"))
