"""Finds secrets in texts by a trigram index, so that few texts meet a pattern.

Each rule's pattern is turned into a Boolean trigram query: every text that the
pattern can match holds, for each clause, all trigrams of one of its
alternatives.  Texts are indexed shard by shard (trigram to the texts that hold
it, letters folded), postings are intersected, and only the texts left are
searched by the pattern.  A rule whose pattern has no mandatory trigrams
searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text in one shard of the index; strings that one clause spells out at most.
SHARD_BYTES, SPELLED = 1 << 20, 64


@dataclass(frozen=True)
class Rule:
    """``group`` is the part of a match that needs at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _spelled(items: list) -> set[str] | None:
    """Every string that the parsed pattern matches, if they are few."""
    out = {""}
    for kind, arg in items:
        if kind is op.LITERAL:
            part = {chr(arg)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
            part = {chr(c) for _, c in arg}
        elif kind is op.SUBPATTERN:
            part = _spelled(arg[-1])
        elif kind is op.BRANCH:
            each = [_spelled(x) for x in arg[1]]
            part = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and arg[1] <= 4:
            one = _spelled(arg[2])
            part = one and {"".join(x) for n in range(arg[0], arg[1] + 1) for x in _products(one, n)}
        else:
            part = None
        if part is None or len(out) * len(part) > SPELLED:
            return None
        out = {a + b for a in out for b in part}
    return out


def _products(strings: set[str], n: int) -> list[tuple[str, ...]]:
    out = [()]
    for _ in range(n):
        out = [(*x, s) for x in out for s in strings][:SPELLED + 1]
    return out


def trigram_query(pattern: str) -> list[list[frozenset[int]]]:
    """Clauses of alternatives of trigrams (three folded bytes as one number); empty if none is mandatory."""
    runs, run = [], {""}

    def walk(items: list) -> None:
        nonlocal run
        for item in items:
            part = _spelled([item])
            if part is not None and len(run) * len(part) <= SPELLED:
                run = {a + b for a in run for b in part}
                continue
            runs.append(run)
            run = part or {""}
            if part is None and item[0] is op.SUBPATTERN:
                walk(item[1][-1])
            elif part is None and item[0] is op.MAX_REPEAT and item[1][0] > 0:
                walk(item[1][2])
                runs.append(run)
                run = {""}

    walk(list(parser.parse(pattern)))
    clauses = []
    for strings in [*runs, run]:
        folded = [s.encode().lower() for s in strings]
        if min(map(len, folded)) >= 3:
            clauses.append([frozenset(int.from_bytes(s[i:i + 3]) for i in range(len(s) - 2)) for s in folded])
    return clauses


def _postings(texts: list[bytes], wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each wanted trigram in the shard the texts that hold it."""
    raw = np.frombuffer(b"\n".join(texts).lower(), np.uint8).astype(np.uint32)
    codes = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    at = np.flatnonzero(wanted[codes])
    if not len(at):
        return {}
    ends = np.cumsum([len(t) + 1 for t in texts])
    pairs = np.unique((codes[at].astype(np.int64) << 32) | np.searchsorted(ends, at, side="right"))
    keys, starts = np.unique(pairs >> 32, return_index=True)
    return dict(zip(keys.tolist(), np.split(pairs & 0xFFFFFFFF, starts[1:])))


def _candidates(query: list[list[frozenset[int]]], postings: dict[int, np.ndarray], n: int) -> np.ndarray:
    left = np.ones(n, bool)
    for clause in query:
        some = np.zeros(n, bool)
        for grams in clause:
            every = np.ones(n, bool)
            for g in grams:
                held = np.zeros(n, bool)
                held[postings.get(g, [])] = True
                every &= held
            some |= every
        left &= some
    return np.flatnonzero(left)


def _finder(rules: tuple[Rule, ...]) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(r.pattern) for r in rules]
        patterns = [re.compile(r.pattern, re.ASCII) for r in rules]
        wanted = np.zeros(1 << 24, bool)
        wanted[[g for q in queries for c in q for a in c for g in a]] = True

        def search(texts: list[str], raw: list[bytes]) -> list[list[dict]]:
            postings, found = _postings(raw, wanted), [[] for _ in texts]
            for k, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for i in _candidates(query, postings, len(texts)) if query else range(len(texts)):
                    found[i] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            return [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(x)] for x in found]

        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            out, shard, raw, size = [], [], [], 0
            for t in texts:
                shard.append(t)
                raw.append(t.encode("utf-8", "surrogatepass"))
                size += len(raw[-1])
                if size > SHARD_BYTES:
                    out += search(shard, raw)
                    shard, raw, size = [], [], 0
            out += search(shard, raw) if shard else []
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["key", "spans"])
    return run


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key`` and ``spans`` (kind, start, end in code points; end exclusive) of every row.

    Spans are ordered by start, then by the order of the rules.  Matches of one
    rule don't overlap.  Null and empty texts have no spans; repeated rows are
    searched each; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(_finder(rules), f"key {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")
            .withColumnRenamed("key", key))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    base = [r.kind for r in RULES[:3]]
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", *(F.size(of([k])).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(joined(of(base)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
