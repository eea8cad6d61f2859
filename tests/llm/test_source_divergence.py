"""Divergences between sources against exact sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from larder.llm import source_divergence as sd

SCHEMA = "doc_id bigint, lang string, source string, text string, p bigint"


def _share(counts: Counter, kept: set[str]) -> dict[str, int]:
    total = sum(counts[w] for w in kept) + len(kept)
    return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}


def _divergence(p: dict[str, int], q: dict[str, int]) -> dict[str, int]:
    return {w: (p[w] - q[w]) ** 2 // q[w] for w in p}


def _ranked(values: dict[str, int]) -> list[tuple[str, int, int]]:
    order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
    return [(item, value, i + 1) for i, (item, value) in enumerate(order)]


def _brute_force(rows, top: int) -> set[tuple]:
    groups, documents = {}, Counter()
    for _, lang, source, text, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
        documents.update({(lang or "", w) for w in words})
    out = set()
    for lang in {g[0] for g in groups}:
        kept = {w for (of, w), n in documents.items() if of == lang and n >= 3}
        sources = {s: c for (of, s), c in groups.items() if of == lang}
        shares = {s: _share(c, kept) for s, c in sources.items()}
        whole = _share(sum(sources.values(), Counter()), kept)
        for s, p in shares.items():
            pairs = {o: sum(_divergence(p, q).values()) for o, q in shares.items() if o != s}
            terms = {w: v for w, v in _divergence(p, whole).items() if sources[s][w] and p[w] > whole[w]}
            out |= {(lang, s, "pair", *r) for r in _ranked(pairs)} | {(lang, s, "term", *r) for r in _ranked(terms)[:top]}
    return out


@pytest.mark.parametrize("sources,terms", [(32, 16_384), (2, 10)])
def test_divergence_is_exact_in_any_cells(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(sd, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(sd, "TERMS_PER_BLOCK", terms)
    rng = random.Random(12)
    words = ["The", "the", "É", "é", "naïve", "x1y", "Ωmega", *(f"w{chr(97 + i)}" for i in range(25))]
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", "ab", "", None, "z"]),
             " ".join(rng.choices(words, k=rng.randrange(30))), 1) for i in range(150)]
    rows += [(200, "en", "silent", None, 1), (201, "fr", "alone", "un deux", 1), (202, "it", "x", "uno", 1), (203, "it", "y", "", 1),
             (204, "en", "long", "the " * 60_000, 1), rows[0], rows[0]]
    got = [tuple(r) for r in sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), top_terms=6).collect()]
    assert len(got) == len(set(got)) and set(got) == _brute_force(rows, 6)


def test_no_documents_have_no_divergence(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
