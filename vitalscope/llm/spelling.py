"""Groups spelling variants: words one letter apart, led by the most frequent one.

A word and its variant share either the word's first half or its second half, so
each word is searched twice in an FM-index of the vocabulary: one half is
matched letter by letter from the word's outer end, the other with one error
allowed.  Both searches run in one direction, the first over the words as they are, the
second over the reversed words with an index of their own.

The vocabulary grows with the texts, so the index is built in shards.  A word is
in the shards of all halves that a variant of it can have, and searched in the shard of
its own half.  A crowded shard is cut into a grid of blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.llm.common import stored
from vitalscope.operators.joins import bounded_broadcast

#: Letters and occurrences that a word needs; how much more frequent its leading form has to be.
MIN_LETTERS, MIN_TIMES, LEAD = 5, 3, 2
#: Words in a shard, about, and in a block of a crowded shard.
SHARD_WORDS, BLOCK_WORDS = 30_000, 150_000
#: A task passes its word counts on when it holds so many words.
HELD_WORDS = 500_000
#: Latin-1 letters with A-Z folded; other bytes part words.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z folded."""
    return (text or "").encode("latin-1", "replace").translate(_FOLDED).split(b" ")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    times: Counter = Counter()

    def rows() -> pa.RecordBatch:
        times.pop(b"", None)
        out = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in times], pa.string()), pa.array(list(times.values()), pa.int64())], ["word", "n"])
        times.clear()
        return out

    for batch in batches:
        for text in batch.column(0).to_pylist():
            times.update(latin_words(text))
            if len(times) > HELD_WORDS:
                yield rows()
    yield rows()


class Index:
    """FM-index of sorted distinct words, each after a delimiter, taken as a ring.

    Row r of the ring's sorted rotations starts with the delimiter and word r, for r below the number of words.
    """

    def __init__(self, codes: np.ndarray, letters: int) -> None:
        n = len(codes)
        rank, width, order = codes.astype(np.int64), 1, None
        while order is None or rank[order[-1]] < n - 1:  # rotations are sorted by prefixes of doubling length
            key = rank * n + np.roll(rank, -width) if order is not None else rank
            width *= 2 if order is not None else 1
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        self.n, self.letters, self.words = n, letters, int((codes == 0).sum())
        self.last = codes[order - 1].astype(np.int64)
        places = np.argsort(self.last, kind="stable")
        self.keys = self.last[places] * n + places
        self.step = np.empty(n, np.int64)  # the row of the rotation that starts one letter earlier
        self.step[places] = np.arange(n)
        self.before = np.full(n, -1)  # the last row above with the same last letter
        same = self.last[places[1:]] == self.last[places[:-1]]
        self.before[places[1:][same]] = places[:-1][same]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that start with ``letter`` and what the rows ``low`` to ``high`` start with."""
        return np.searchsorted(self.keys, letter * self.n + low), np.searchsorted(self.keys, letter * self.n + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each range every letter that can stand before it: number of the range, letter and new range."""
        wide = high - low > 4 * self.letters
        every = np.repeat(np.flatnonzero(wide), self.letters - 1)
        letter = np.tile(np.arange(1, self.letters), int(wide.sum()))
        first, end = self.extend(letter, low[every], high[every])
        few = np.flatnonzero(~wide)
        size = (high - low)[few]
        one = np.repeat(few, size)
        row = np.arange(len(one)) - np.repeat(np.cumsum(size) - size, size) + low[one]
        new = (self.before[row] < low[one]) & (self.last[row] > 0)
        one, row = one[new], row[new]
        of, letter = np.concatenate([every, one]), np.concatenate([letter, self.last[row]])
        first = np.concatenate([first, self.step[row]])
        end = np.concatenate([end, np.searchsorted(self.keys, self.last[row] * self.n + high[one])])
        some = end > first
        return of[some], letter[some], first[some], end[some]

    def near(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for every indexed word with exactly one error before the last ``exact`` letters of a query."""
        query = np.arange(len(sizes))
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), self.words)
        # Ranges with an error behind them: query, letters still to match, range.
        open_, found = [np.empty(0, np.int64)] * 4, []
        matched = 0
        while len(query) or len(open_[0]):
            q, left, lo, hi = open_
            done = left < 0  # the delimiter has been matched as well
            found.append((q[done], lo[done]))
            q, left, lo, hi = (x[~done] for x in open_)
            lo, hi = self.extend(np.where(left > 0, codes[starts[q] + np.maximum(left, 1) - 1], 0), lo, hi)
            some = hi > lo
            states = [[x[some] for x in (q, left - 1, lo, hi)]]

            free = np.flatnonzero(exact[query] <= matched)
            q, left = query[free], sizes[query[free]] - matched
            of, letter, lo, hi = self.letters_before(low[free], high[free])
            states.append([q[of], left[of], lo, hi])  # a letter more
            other = (left[of] > 0) & (letter != codes[starts[q[of]] + np.maximum(left[of], 1) - 1])
            states.append([q[of][other], left[of][other] - 1, lo[other], hi[other]])  # another letter
            more = left > 0
            states.append([q[more], left[more] - 1, low[free][more], high[free][more]])  # a letter less
            open_ = [np.concatenate(x) for x in zip(*states)]

            going = sizes[query] > matched
            query, low, high = query[going], low[going], high[going]
            low, high = self.extend(codes[starts[query] + sizes[query] - matched - 1], low, high)
            some = high > low
            query, low, high, matched = query[some], low[some], high[some], matched + 1
        pairs = np.unique(np.concatenate([q * self.n + word for q, word in found]))
        return pairs // self.n, pairs % self.n


def _search(rows: pa.Table) -> pa.Table:
    """Near words of the queries (``exact`` above 0) among the indexed words of one block, summed up per query."""
    back, text, n, exact = (rows[c].to_pylist() for c in ("back", "text", "n", "exact"))
    times = dict(sorted((t, k) for t, k, e in zip(text, n, exact) if not e))
    known = list(times)
    asked, halves = zip(*asked) if (asked := [(t, e) for t, e in zip(text, exact) if e]) else ((), ())
    best: dict[str, tuple[int, int, str]] = {}
    if known and asked:
        ring = np.frombuffer("".join("\0" + w for w in [*known, *asked]).encode("utf-32-le"), np.uint32)
        alphabet, codes = np.unique(ring, return_inverse=True)
        size, sizes = sum(map(len, known)) + len(known), np.array([len(w) for w in asked])
        query, word = Index(codes[:size], len(alphabet)).near(codes, size + np.cumsum(sizes + 1) - sizes, sizes, np.array(halves))
        for q, w in zip(query.tolist(), word.tolist()):
            own, near = asked[q], known[w]
            # Reversed words that share the other half as well are left to the search over words as they are.
            if back[0] and near.startswith(own[:len(own) - halves[q]]):
                continue
            count, least, form = best.get(own, (0, 0, ""))
            best[own] = (count + 1, *min((least, form), (-times[near], near[::-1] if back[0] else near)))
    return pa.table({"word": pa.array([w[::-1] if back[0] else w for w in best], pa.string()), "n_near": pa.array([c for c, *_ in best.values()], pa.int64()),
                     "form_n": pa.array([-k for _, k, _ in best.values()], pa.int64()), "form": pa.array([f for *_, f in best.values()], pa.string())})


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, form_n, form``: number of words one letter apart, and the most frequent of them; words without any are left out."""
    shards = 1 + words.count() // shard_words
    length = F.length("text")
    # The half matched exactly: the longer one from the end, the shorter one of the reversed word.
    half = lambda size: F.floor((size + F.when(F.col("back"), 0).otherwise(1)) / 2).cast("int")
    place = lambda exact, of: F.struct(exact.alias("exact"), F.pmod(F.xxhash64("back", F.right("text", of)), F.lit(shards)).alias("shard"))
    places = F.array_distinct(F.array(place(half(length), half(length)), *(place(F.lit(0), half(length + d)) for d in (-1, 0, 1))))
    both = words.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("text", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
    rows = stored(both.select("back", "text", "n", F.explode(places).alias("at")).select("back", "text", "n", "at.*"), "word-halves")
    blocks = rows.groupBy("back", "shard").agg(F.ceil(F.count("*") / block_words).alias("blocks"))
    own, other = F.pmod(F.xxhash64("text"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    asked = F.col("exact") > 0
    grid = (rows.join(bounded_broadcast(blocks), ["back", "shard"]).withColumn("own", own).withColumn("other", other)
            .select("back", "shard", "text", "n", "exact", F.when(asked, F.col("other")).otherwise(F.col("own")).alias("i"), F.when(asked, F.col("own")).otherwise(F.col("other")).alias("j")))
    found = grid.groupBy("back", "shard", "i", "j").applyInArrow(_search, "word string, n_near long, form_n long, form string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form")))


def _roots(links: DataFrame) -> DataFrame:
    """``word, root``: the last word on the way from form to form; each round doubles the steps taken."""
    tops = stored(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = tops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if tops.join(further, "root", "left_semi").isEmpty():
            return tops
        tops = stored(tops.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_times: int = MIN_TIMES, lead: float = LEAD,
                      shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The vocabulary of the texts with the leading form of each word.

    Words are runs of Latin letters up to U+00FF, with A-Z folded, of at least
    ``min_letters`` letters that occur ``min_times`` times.  A word's ``form`` is the
    most frequent word that one letter added, left out or replaced makes of it (ties: the
    first in code-point order), if that occurs ``lead`` times as often; else null.
    ``root`` is where the forms lead to in the end, the word itself if it has none.
    Returns ``word, form, root, n, n_near, form_n``.  Null and empty texts have no words;
    repeated rows count each; other columns are ignored.
    """
    if min_letters < 3 or lead <= 1:
        raise ValueError("words need at least three letters, and a lead above 1")
    words = stored(docs.select(F.col(text).alias("text")).mapInArrow(_counted, "word string, n long").where(F.length("word") >= min_letters)
                   .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_times), "words")
    near = words.join(near_words(words, shard_words, block_words), "word", "left")
    leads = F.col("form_n") >= lead * F.col("n")
    formed = stored(near.select("word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(leads, F.col("form_n")).alias("form_n")), "word-forms")
    return (formed.join(_roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
