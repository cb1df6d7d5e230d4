"""Vectorised word and word-window hashes of whole texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Those are single bytes in UTF-8, so texts are
cut and hashed on their bytes, many texts at once, without a Python object per
word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

_GAP = re.compile(rb"[\x20\x09-\x0d]")
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, *range(0x09, 0x0E)]] = True
#: A random 64-bit value for each byte.
_VALUE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2^64
_INVERSE = pow(_BASE, -1, 2**64)
#: Texts are hashed in runs of about so many bytes; longer texts in pieces, cut between words.
RUN_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest table made so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(1 << max(12, int(n - 1).bit_length()), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hashes(raw: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word."""
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(_IS_GAP[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUE[_LOWER[raw] if lower else raw] * _power(_BASE, len(raw)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(raw) + 1)[starts]), starts


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word of the UTF-8 ``text``, in order; ``lower`` folds A-Z first."""
    parts, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        gap = _GAP.search(text, at + RUN_BYTES)
        end = gap.start() if gap else len(text)
        parts.append(_hashes(np.frombuffer(text, np.uint8, end - at, at), lower)[0])
        at = end
    return np.concatenate(parts)


def hashed_runs(texts: Sequence[str | None], lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash many texts, about a megabyte at a time.

    Yields (index of the run's first text, word hashes of the run, bounds);
    text ``first + i`` has the hashes ``bounds[i]:bounds[i + 1]``.  A null text
    has no words.
    """
    run: list[bytes] = []
    first = size = 0
    for i in range(len(texts) + 1):
        raw = (texts[i] or "").encode("utf-8", "surrogatepass") if i < len(texts) else b""
        if run and (i == len(texts) or size + len(raw) > RUN_BYTES):
            if len(run) == 1:
                hashes = word_hashes(run[0], lower)
                yield first, hashes, np.array([0, len(hashes)])
            else:
                offsets = np.cumsum([0, *(len(x) + 1 for x in run)])
                hashes, starts = _hashes(np.frombuffer(b"\n".join(run), np.uint8), lower)
                yield first, hashes, np.searchsorted(starts, offsets)
            run, first, size = [], i, 0
        run.append(raw)
        size += len(raw) + 1


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=total[1:])
    return mix((total[size:] - total[:n]) * _power(_INVERSE, n))
