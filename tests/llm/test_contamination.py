"""Benchmark passages against a comparison of every window with every text."""

from __future__ import annotations

import random
import re

import pytest

from vitalscope.llm.contamination import find_passages

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))


def test_passages_match_a_comparison_of_all_windows(spark):
    # Made-up texts over few words, so that parts of windows occur everywhere.
    rng = random.Random(8)
    make = lambda n: " ".join(rng.choices(["On", "the", "é", "7", "of", "it's", "a-b"], k=n))
    items = [(i, make(rng.choice([1, 2, 3, 9, 10, 11, 30]) if i > 3 else 25)) for i in range(40)]
    items = [(i, t) for i, t in items if len(words_of(t)) > 3 or i % 3 == 0] + [(100, None), (101, " - "), (5, items[5][1]), (102, items[0][1])]
    docs = [(i, make(rng.randint(0, 80)) + "; " + (rng.choice(items)[1] or "") + make(rng.randint(0, 30))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "..."), (903, make(20000)), (904, items[0][1].upper())]
    want = {}
    for d, text in docs:
        words, gone, found = words_of(text), set(), set()
        for i, item in items:
            own = words_of(item)
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
            starts = [k for k in range(len(words) - n + 1) if tuple(words[k:k + n]) in windows]
            gone |= {k + j for k in starts for j in range(n)}
            found |= {str(i)} if starts else set()
        want[d] = (len(words), sorted(gone), sorted(found))
    df = spark.createDataFrame([(*r, "extra") for r in docs], "doc_id int, text string, items string").repartition(3)
    bench = spark.createDataFrame([(*r, 0) for r in items], "item_id int, text string, key int")
    for shard_bytes in (1 << 20, 300):
        got = find_passages(df, bench, shard_bytes=shard_bytes).collect()
        assert {r.doc_id: (r.n_words, [k for s in r.spans for k in range(s.start, s.end)], r["items"]) for r in got} == want


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables_have_no_passages(spark, docs, items):
    got = find_passages(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert [(r.n_words, r.spans) for r in got] == [(2, [])] * len(docs)
