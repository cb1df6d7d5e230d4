"""Packs tokenized examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments (pieces of examples) and
loss-bearing tokens.  Each task fills one sequence at a time from a pool of
waiting examples and takes the one whose demand has the largest dot product
with the room that is left: long examples while there is room, then those that
use what remains.  Examples are cut where a limit is reached.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END_ID = 1
#: Examples that wait for a place; words whose ids a worker remembers.
POOL, REMEMBERED = 64, 1_500_000


#: Latin-1 in lower case, with spaces for line ends and tabs.
_FOLD = bytes(0x20 if 9 <= i <= 13 else ord(chr(i).lower()) for i in range(256))
#: Words of plain letters, and marks (but apostrophes) right after such a letter.
_PLAIN = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
_MARK = re.compile(rb"[!-&(-/:-@\[-`{-~](?<=[a-z\xdf-\xf6\xf8-\xff].)")


def _words(text: str) -> list[str]:
    """Parts of a text that the tokenizer never joins; in Latin-1 texts, marks stand apart from words."""
    try:
        folded = _MARK.sub(rb" \g<0>", text.encode("latin-1").translate(_FOLD)).decode("latin-1")
    except UnicodeEncodeError:
        folded = text.replace("\n", " ")
    return folded.split(" ")


class WordTokenizer:
    """Ids of whole texts by a tokenizer that folds case and joins neither words nor letters and marks.

    A word is encoded when it first occurs.  Plain words skip the tokenizer's
    normalising steps and are encoded many at a time.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers as pre

        self.encode, letters = Tokenizer.from_file(path).encode_batch_fast, Tokenizer.from_file(path)
        letters.normalizer = None
        letters.pre_tokenizer = pre.CharDelimiterSplit(" ")
        # The vocabulary spells letters beyond ASCII by their bytes.
        by_bytes = pre.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = {c: by_bytes(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.encode_letters = letters.encode_batch_fast
        vocabulary = letters.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Special tokens of the vocabulary are found in the text before anything else.
        self.special = {t.content: array("I", [i]).tobytes() for i, t in letters.get_added_tokens_decoder().items()}
        self.split = re.compile("(%s)" % "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))).split if self.special else None
        self.known = {"": b""} | self.special

    def _parts(self, text: str | None) -> list[str]:
        if not text or not self.special or not any(s in text for s in self.special):
            return _words(text or "")
        return [w for part in self.split(text) for w in ([part] if part in self.special else _words(part))]

    def _learn(self, words: list[str]) -> None:
        for w, e in zip(words, self.encode(words, add_special_tokens=False)):
            self.known[w] = array("I", e.ids).tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        """Encode the words as one text; only a word's last token has the end mark."""
        ids = np.array(self.encode_letters([" ".join(words).translate(self.spelled)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        if len(ends) != len(words):  # the vocabulary lacks a letter's end form
            return self._learn(words)
        raw = ids.tobytes()
        self.known.update((w, raw[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known = {"": b""} | self.special
        words = list(map(self._parts, texts))
        found = [list(map(self.known.get, x)) for x in words]
        new = {w for x, ids in zip(words, found) if None in ids for w, i in zip(x, ids) if i is None}
        plain = list(filter(_PLAIN.fullmatch, new))
        for learn, part in ((self._learn_plain, plain), (self._learn, list(new.difference(plain)))):
            for at in range(0, len(part), 4096):
                learn(part[at:at + 4096])
        return [b"".join([self.known[w] if i is None else i for w, i in zip(x, ids)] if None in ids else ids) for x, ids in zip(words, found)]


_tokenizers: dict[str, WordTokenizer] = {}


def _fill(waiting: list[list], limits: np.ndarray, tokens: int) -> list[tuple]:
    """Take pieces for one sequence with room for ``tokens`` tokens; each is (example, start, length, offset)."""
    room = limits.astype(float)
    room[0] = tokens
    out, offset = [], 0
    # An example waits as [key, ids, total, prompt tokens, start].
    demand = np.array([(x[2] - x[4], 1, x[2] - max(x[3], x[4])) for x in waiting], float)
    while room[0] > 0 and room[1] > 0 and waiting:
        score = (np.minimum(demand, room) / limits) @ (room / limits)
        if room[2] <= 0:  # only tokens without loss still fit
            score[[x[4] >= x[3] for x in waiting]] = -1
        best = int(score.argmax())
        if score[best] < 0:
            break
        x = waiting[best]
        length = int(min(x[2] - x[4], room[0], max(0, x[3] - x[4]) + room[2]))
        out.append((x, x[4], length, offset))
        room -= (length, 1, max(0, x[4] + length - max(x[3], x[4])))
        offset += length
        x[4] += length
        if x[4] == x[2]:
            waiting.pop(best)
            demand = np.delete(demand, best, 0)
        else:
            demand[best] = (x[2] - x[4], 1, x[2] - max(x[3], x[4]))
    return out


def _packed(path: str, limits: tuple[int, int, int], key_type: pa.DataType) -> callable:
    room = np.array(limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        waiting: list[list] = []
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            cols = list(zip(*rows))
            rows.clear()
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)],
                                              ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def place(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal number
            while len(waiting) > least:
                left = sum(x[2] - x[4] for x in waiting)
                # The last sequences of a task have powers of two as lengths and so need no padding.
                size = limits[0] if left >= limits[0] else 1 << (left.bit_length() - 1)
                for x, start, length, offset in _fill(waiting, room, size):
                    rows.append((x[0], start, length, x[1][4 * start:4 * (start + length)], x[2], number, offset))
                number += 1
                if len(rows) >= 2000:
                    yield batch()

        for b in batches:
            keys, prompts, texts = (c.to_pylist() for c in b.columns)
            for at in range(0, len(keys), 256):
                part = slice(at, at + 256)
                encode = _tokenizers[path].ids
                for k, p, t in zip(keys[part], encode(prompts[part]), encode(texts[part])):
                    ids = p + t + np.array([END_ID], "<u4").tobytes()
                    waiting.append([k, ids, len(ids) // 4, len(p) // 4, 0])
                    if len(waiting) > POOL:
                        yield from place(POOL)
        yield from place(0)
        if rows:
            yield batch()
    return run


def pack(examples: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", prompt: str | None = None,
         max_tokens: int = 2048, max_segments: int = 512, max_trained: int | None = None) -> DataFrame:
    """Pack every example into sequences of at most ``max_tokens`` tokens.

    An example's ids are those of its prompt (if any; they bear no loss), its text and one end id.
    ``tokenizer`` is the path of a tokenizer file that all executors can open.
    Returns a row per piece: ``key``, ``start`` (its example's ids before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence).  Null texts count
    as empty and hold the end id alone; repeated rows are packed each; other
    columns are ignored.
    """
    kind = examples.schema[key].dataType
    rows = examples.select(F.col(key).alias("key"), (F.col(prompt) if prompt else F.lit("")).alias("prompt"), F.col(text).alias("text"))
    from pyspark.sql.pandas.types import to_arrow_type

    limits = (max_tokens, max_segments, max_trained or max_tokens)
    out = rows.mapInArrow(_packed(tokenizer, limits, to_arrow_type(kind)),
                          f"key {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("key", key)


def piece_digest(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return piece_digest(pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file()))
