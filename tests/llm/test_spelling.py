"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vitalscope.llm.spelling import spelling_variants

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts: list[str | None]) -> set[tuple]:
    times = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "")))
    folded = Counter()
    for w, n in times.items():
        folded[w.translate(FOLD)] += n
    words = {w: n for w, n in folded.items() if n >= 3 and len(w) >= 5}
    letters = sorted(set("".join(words)))
    forms, near = {}, {}
    for w, n in words.items():
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1) if len(b) >= k}
        near[w] = edits & set(words) - {w}
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
    out = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(near[w]), words[forms[w]] if forms[w] else None))
    return out


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 40, "block_words": 60}])
def test_variants_match_a_comparison_of_all_words(spark, sizes):
    # Made-up words: few letters, many ends in common, variants of variants; some very long ones.
    rng = random.Random(3)
    base = ["".join(rng.choices("abÉ÷z", k=rng.randint(3, 9))) + rng.choice(["tion", "aaaa", "", ""]) for _ in range(150)] + ["q" * 3000, "q" * 3001]
    texts: list[str | None] = [None, "", " - ", "日本 word-word 12word", "aaaaa AAAAA aaaaa aaaaaa", "stern " * 3 + "sterne " * 6 + "sterned " * 12 + "stemned " * 24]
    for _ in range(400):
        words = [base[min(int(rng.expovariate(0.03)), 151)] for _ in range(30)]
        for k in range(0, 30, 3):
            i = rng.randrange(len(words[k]) + 1)
            words[k] = words[k][:i] + rng.choice(["", "a", "b"]) + words[k][i + rng.randint(0, 1):]
        texts.append(rng.choice([" ", ", ", "日"]).join(words))
    df = spark.createDataFrame([(t, "extra", 5) for t in texts], "text string, word string, n int").repartition(3)
    got = [tuple(r) for r in spelling_variants(df, **sizes).collect()]
    want = expected(texts)
    assert len(got) == len(want) > 200 and set(got) == want and any(f and r != f for _, f, r, *_ in want)


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
