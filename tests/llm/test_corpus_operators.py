"""Corpus operators against brute-force versions, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalscope.llm import fingerprints, mixing, near_duplicates, packing, pseudonyms, quality, repeats, secrets, topk

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, id long"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, null, blank, tiny and very long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(900)]
    text = lambda n: "\n".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() + "." for _ in range(n))
    base, passage = text(9), text(5)
    out: list[str | None] = [None, "", " \n\t ", "one", "One two", "one two", "a b c d", "x" * 5000, text(1500)]
    out += [base] * 5 + [text(rng.randint(1, 20)) for _ in range(30)]
    for _ in range(40):
        w = base.split(" ")
        for i in rng.sample(range(len(w)), rng.randint(1, 4)):
            w[i] = rng.choice(vocabulary)
        out.append(" ".join(w))
    out += [text(3) + "\n" + passage + "\n" + text(2) for _ in range(12)]
    out += ["same word " * 60, "no\x1cgap here or here " * 9]
    return {3 * i + 1: t for i, t in enumerate(out)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", ("a", "b", None)[k % 3] if k % 5 else "a", 0, "extra", k) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(links: list[tuple[int, int]], members: list[int]) -> dict[int, int]:
    label = {m: m for m in members}
    for a, b in links:
        x, y = label[a], label[b]
        label = {m: min(x, y) if v in (x, y) else v for m, v in label.items()}
    return label


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for k, t in texts.items():
        w = words_of((t or "").translate(fold))
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    keys = sorted(sets)
    links = [(a, b) for a in keys for b in keys if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(links, keys)
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), want[k], want[k] == k) for k in keys}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_buckets_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 400)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_repeated_windows_match_a_count_of_all(docs, texts, empty):
    split = {k: words_of(t) for k, t in texts.items()}
    count = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    want = {}
    for k, w in split.items():
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    got = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept.decode()) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 1000
    assert repeats.remove_repeats(empty).count() == 0


def test_packing_places_every_id_once(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    pieces = packing.pack(docs, path, max_tokens=256, max_segments=8, max_trained=200).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(by_doc.setdefault(p.doc_id, b"")) // 4 and len(p.ids) == 4 * p.length
        by_doc[p.doc_id] += p.ids
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc == {k: np.array([*encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for k, t in texts.items()}
    for s in by_sequence.values():
        s.sort(key=lambda p: p.offset)
        assert [p.offset for p in s] == [sum(q.length for q in s[:i]) for i in range(len(s))]
        assert sum(p.length for p in s) <= 200 and len(s) <= 8
    row = packing.piece_digest(packing.pack(docs.where("doc_id = 10"), path)).first()
    assert row.ids_crc32 == zlib.crc32(by_doc[10])
    assert packing.pack(empty, path).count() == 0


def test_special_tokens_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["End.<|endoftext|>Start", "<|startoftext|>", "a <|ENDOFTEXT|> b<|endoftext|><|endoftext|>'s", "日本<|endoftext|>語 x", "<|endoftext|", None]
    want = [np.array(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert packing.WordTokenizer(path).ids(texts) == want


def test_mix_meets_its_targets_and_repeats_itself(docs, texts, empty):
    got = mixing.mix(docs).collect()
    assert {r.doc_id: r["size"] for r in got} == {k: len(words_of(t)) for k, t in texts.items()}
    assert all(r.taken <= 3 * r["size"] for r in got)
    total, taken = sum(r["size"] for r in got), Counter()
    targets = {r.source_size: r.target for r in got}
    assert abs(sum(targets.values()) - total) < 1e-6 * total and all(t <= 3 * s + 1e-6 for s, t in targets.items())
    for r in got:
        taken[r.source_size] += r.taken
    assert all(abs(taken[s] - t) <= max(200, 0.03 * t) for s, t in targets.items())
    assert {tuple(r) for r in mixing.mix(docs.repartition(5)).collect()} == {tuple(r) for r in got}
    assert mixing.mix(empty).count() == 0


def test_fingerprints_ignore_order_and_add_up(spark, docs, texts, empty):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    keys = sorted(texts)
    for k, after in zip(keys, keys[1:] + keys[:1]):
        t, n = texts[k] or "", len(texts[k] or "") // 2
        edited = t[:len(t) - n] + (texts[after] or "")[:n]
        assert (got[k].n_chars, got[k].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    prints = {}
    for k in keys:
        prints.setdefault(got[k].fingerprint, set()).add(texts[k] or "")
    assert all(len(same) == 1 for same in prints.values())
    rows = spark.createDataFrame([(1, "a b\nc d"), (2, "c d\na b"), (3, "a b"), (4, "c d")], "k int, text string")
    sums = {r.k: np.array(r.sums) for r in fingerprints.fingerprints(rows, ["k"]).collect()}
    assert (sums[1] == sums[2]).all() and (sums[3] + sums[4] == sums[1]).all()
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_secrets_match_a_search_of_every_text(spark):
    # Made-up credentials for this test.
    odd = ["Token: 'abcdefgh1'", "api_key=short", "APIKEY = longenough==", "AKIA" + "Z" * 12, "AKIA" + "Z" * 11, "f" * 31, "f" * 40 + "g" + "0" * 32,
           None, "", "é password=token=12345678 secret:abcdefgh", "ſecret=abcdefghijk", "ghp_" + "a" * 36, "-----BEGIN RSA PRIVATE KEY-----"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id int, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(df).collect()}
    for i, t in enumerate(odd):
        want = [(m.start(), k, r.kind, m.end()) for k, r in enumerate(secrets.RULES) for m in re.finditer(r.pattern, t or "", re.ASCII)
                if m.end(r.group) - m.start(r.group) >= r.least]
        assert got[i] == [(kind, s, e) for s, _, kind, e in sorted(want)]
    assert sum(map(len, got.values())) >= 9


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data for this test.
    text = "Card 4111 1111 1111 1111, +1 (974) 555-3436, 10.0.0.7, ann.34@mail.example.com, 2021-02-29 and 2020-02-29."
    df = spark.createDataFrame([(1, text), (2, "4111111111111111"), (3, None), (4, "")], "doc_id int, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "secret").collect()}
    shape = lambda t: re.sub(r"\d", "9", re.sub(r"\d+\.\d+\.\d+\.\d+", "ip", re.sub(r"[a-z]+\.\d\d@", "mail@", t)))
    assert shape(got[1].text) == shape(text) and {k: n for k, n in got[1].replaced.asDict().items() if n} == dict.fromkeys(["email", "address", "date", "phone", "card"], 1) and "2021-02-29" in got[1].text
    assert re.sub(r"\D", "", got[1].text[5:24]) == got[2].text != "4111111111111111"
    assert (got[3].text, got[4].text) == (None, "")
    assert sorted(pseudonyms.permute(v, 97, b"k", "x") for v in range(97)) == list(range(97))
    assert all(pseudonyms.permute(pseudonyms.permute(v, 10**7, b"k", "x"), 10**7, b"k", "x", back=True) == v for v in (0, 5, 9_999_999))


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(400)] + [(i, rows_like) for i, rows_like in zip(range(400, 430), [[0.5] * 6] * 30)]
    rows += [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v + [0] * (6 - len(v)))).astype(int) for i, v in rows if v and v[0] is not None and v[0] == v[0]}
    want = [(q, n + 1, i, -s) for q in whole if q % 20 == 0 for n, (s, i) in enumerate(sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:10])]
    assert sorted(map(tuple, topk.top_k(df, F.col("vec_id") % 20 == 0).collect())) == sorted(want)
    assert topk.top_k(df.limit(0), F.lit(True)).count() == 0


def test_quality_scores_hold_out_of_sample(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = quality.run_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.97


def test_cards_beside_other_numbers_are_replaced(spark):
    # Made-up texts with a card number for trials.
    texts = ["4111111111111111 12/27", "4111 1111 1111 1111 123", "1234 4111 1111 1111 1111", "4111111111111111 12/12/2025"]
    df = spark.createDataFrame(list(enumerate(["4111111111111111", *texts])), "doc_id int, text string")
    alone, *got = pseudonyms.pseudonymise(df, "secret").orderBy("doc_id").collect()
    assert all(r.replaced.card == 1 and alone.text in re.sub(r"[ ]", "", r.text) for r in got)
    assert got[0].text.endswith(" 12/27") and got[1].text.endswith(" 123")


def test_further_formats_stay_valid_and_linked(spark):
    # Made-up numbers and account for this test.
    texts = ["+44 20 7946 0958", "+442079460958", "219-09-9999", "666-09-9999", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "GB83 WEST 1234 5698 7654 32",
             "12 March 2021", "2021-03-12", "31 February 2021"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text for r in pseudonyms.pseudonymise(df, "secret").orderBy("doc_id").collect()]
    plain = lambda t: t.replace(" ", "")
    assert [a == b for a, b in zip(got, texts)] == [False, False, False, True, False, False, True, False, False, True]
    assert plain(got[0]) == got[1] and plain(got[4]) == got[5] and got[0].startswith("+44 ")
    number = int("".join(str(int(c, 36)) for c in got[5][4:] + got[5][:4]))
    assert number % 97 == 1 and got[5][4:8] == "WEST" and re.fullmatch(r"\d{3}-\d\d-\d{4}", got[2])
    day, month, year = got[7].split()
    assert got[8] == f"{year}-{pseudonyms.MONTHS.index(month) + 1:02}-{int(day):02}"


def test_many_values_in_one_text_are_replaced_in_time(spark):
    text = " ".join(f"10.{i // 250}.{i % 250}.7" for i in range(16000))
    start = time.monotonic()
    row = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id int, text string"), "secret").first()
    assert row.replaced.address == 16000 == len(set(row.text.split())) and time.monotonic() - start < 20


def test_dates_written_month_first_are_replaced(spark):
    # Made-up dates: the same day in two orders, and no date at all.
    df = spark.createDataFrame([(1, "12/31/2020"), (2, "2020-12-31"), (3, "31/31/2020")], "doc_id int, text string")
    first, second, third = (r.text for r in pseudonyms.pseudonymise(df, "secret").orderBy("doc_id").collect())
    year, month, day = second.split("-")
    assert first == f"{month}/{day}/{year}" != "12/31/2020" and third == "31/31/2020"
