"""The source audit against a count of every term, with digests wide and narrow."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vitalscope.llm.divergence import source_divergence

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    groups, docs = {}, {}
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q)**2 // (p + q)
        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s, own in p.items():
            pairs = [(-sum(f(own[t], other[t]) for t in kept), o.encode(), o) for o, other in p.items() if o != s]
            terms = [(-f(own[t], q[t]), t.encode(), t) for t in kept if sources[s][t] and own[t] > q[t]]
            out |= {(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(sorted(terms)[:top])}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: one source holds a third of them, others have no text, no language or no frequent term."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcÉß", k=rng.randint(1, 4))) for _ in range(120)]
    out = [(" ".join(rng.choices(words[:rng.randint(20, 120)], k=rng.randint(0, 60))).title(), rng.choice(["en", "fr", None]),
            rng.choice(["big", "big", "a", "b", "ü", None])) for _ in range(300)]
    return out + [(None, "en", "silent"), ("", "xx", "only"), ("rare words 12 here", "yy", "one"), ("rare", "yy", "two"), ("9 - 7", "", ""), ("wort " * 30000, "fr", "long")]


@pytest.mark.parametrize("bits", [64, 5])
def test_divergence_matches_a_count_of_all_terms(spark, rows, bits):
    df = spark.createDataFrame([(*r, "extra", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(3)
    got = [tuple(r) for r in source_divergence(df, min_docs=10, top=5, bits=bits).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 10, 5)


def test_divergence_of_nothing_is_empty(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
