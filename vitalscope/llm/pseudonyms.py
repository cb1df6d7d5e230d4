"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A value that passes the check of its kind (check digit, calendar, ranges) is
turned into its number among all valid values of that format.  A keyed Feistel
network permutes these numbers, and the result is written back in the same
format.  So a pseudonym is valid too, equal values get equal pseudonyms in all
documents however they are punctuated, and only the key leads back.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 8
#: Fewest digits of a card number.
CARD_DIGITS = 13


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The keyed permutation of 0 .. size-1 at ``value``, or its inverse.

    The network works on an even number of bits; results beyond ``size`` are
    permuted again until one falls inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, length = (1 << half) - 1, half // 8 + 1

    def f(i: int, x: int) -> int:
        seed = f"{kind}:{size}:{i}:{x}".encode()
        out = b"".join(blake2b(seed + bytes([n]), key=key, digest_size=64).digest() for n in range(length // 64 + 1))
        return int.from_bytes(out[:length]) & mask

    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(FEISTEL_ROUNDS)) if back else range(FEISTEL_ROUNDS):
            left, right = (right ^ f(i, left), left) if back else (right, left ^ f(i, right))
        value = left << half | right
        if value < size:
            return value


def _digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _check_digit(body: str) -> int:
    """Last digit of a card number whose other digits are ``body``."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(body)))
    return -total % 10


def card(text: str, at: Callable[[int, int], int]) -> str | None:
    """The whole text is tried first, then its longest part between separators that is a valid number.

    So an expiry date or a security code beside the number does not hide it.
    """
    digits = re.sub(r"\D", "", text)
    if _check_digit(digits[:-1]) != int(digits[-1]):
        groups = [m.span() for m in re.finditer(r"\d+", text)]
        parts = [(a, b) for i, (a, _) in enumerate(groups) for _, b in groups[i:] if (a, b) != (0, len(text))]
        for a, b in sorted(parts, key=lambda p: (-sum(c.isdigit() for c in text[p[0]:p[1]]), p)):
            part = text[a:b]
            if sum(c.isdigit() for c in part) >= CARD_DIGITS and (new := card(part, at)) is not None:
                return text[:a] + new + text[b:]
        return None
    n = len(digits) - 1
    body = f"{at(int(digits[:-1]), 10**n):0{n}}"
    return _digits(text, body + str(_check_digit(body)))


MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")


def named_day(text: str, at: Callable[[int, int], int]) -> str | None:
    """A day with its month written out, by the same permutation as the other dates."""
    day, month, year = text.split()
    number = [m.lower() for m in MONTHS].index(month.lower()) + 1
    new = calendar_day(f"{year}-{number:02}-{int(day):02}", at)
    return new and f"{int(new[8:])} {MONTHS[int(new[5:7]) - 1]} {new[:4]}"


def account(text: str, at: Callable[[int, int], int]) -> str | None:
    """An international bank account number whose check digits are right; country and letters stay."""
    plain = text.replace(" ", "")
    number = lambda t: int("".join(str(int(c, 36)) for c in t))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    digits = re.sub(r"\D", "", plain[4:])
    body = _digits(plain[4:], f"{at(int(digits), 10**len(digits)):0{len(digits)}}")
    new = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def social_security(text: str, at: Callable[[int, int], int]) -> str | None:
    """Areas 1 to 899 but 666, groups and serial numbers from 1."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    value = at(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999)
    area, group, serial = value // 9999 // 99 + 1, value // 9999 % 99 + 1, value % 9999 + 1
    return f"{area + (area >= 666):03}-{group:02}-{serial:04}"


def foreign_phone(text: str, at: Callable[[int, int], int]) -> str | None:
    """A number with a country code, of 8 to 15 digits; the first two stay."""
    digits = re.sub(r"\D", "", text)
    return _digits(text, digits[:2] + f"{at(int(digits[2:]), 10**(len(digits) - 2)):0{len(digits) - 2}}") if 8 <= len(digits) <= 15 else None


def phone(text: str, at: Callable[[int, int], int]) -> str | None:
    """The last ten digits are permuted; a country code stays."""
    digits = re.sub(r"\D", "", text)
    return _digits(text, digits[:-10] + f"{at(int(digits[-10:]), 10**10):010}")


def address(text: str, at: Callable[[int, int], int]) -> str | None:
    parts = [int(x) for x in text.split(".")]
    return ".".join(map(str, at(int.from_bytes(bytes(parts)), 2**32).to_bytes(4))) if max(parts) < 256 else None


def calendar_day(text: str, at: Callable[[int, int], int]) -> str | None:
    """Days from 1900 to 2099, written year first, day first or, if that is no date, month first."""
    a, b, c = map(int, re.split(r"\D", text))
    order = "%Y%m%d" if a > 31 else "%m%d%Y" if b > 12 else "%d%m%Y"
    try:
        day = date(a, b, c) if a > 31 else date(c, a, b) if b > 12 else date(c, b, a)
    except ValueError:
        return None
    low, high = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()
    if not low <= day.toordinal() < high:
        return None
    new = date.fromordinal(low + at(day.toordinal() - low, high - low))
    return _digits(text, new.strftime(order))


def mailbox(text: str, at: Callable[[int, int], int]) -> str | None:
    """Letters stay letters and digits stay digits in the name; the domain stays."""
    name, domain = text.lower().split("@")
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
    value, size = 0, 1
    for c, n in zip(name, sizes):
        value, size = value * n + (int(c) if n == 10 else ord(c) - 97 if n == 26 else 0), size * n
    new, out = at(value, size), []
    for c, n in zip(reversed(name), reversed(sizes)):
        new, x = divmod(new, n)
        out.append(str(x) if n == 10 else chr(97 + x) if n == 26 else c)
    return "".join(reversed(out)) + "@" + domain


#: Kind, pattern and rewriting of each format, in the order in which they are tried.
KINDS = (
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mailbox),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", address),
    ("date", r"(?<!\d)(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?!\d)", calendar_day),
    ("date", r"(?<!\d)\d{1,2} (?i:" + "|".join(MONTHS) + r") \d{4}(?!\d)", named_day),
    ("account", r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", account),
    ("social_security", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", social_security),
    ("phone", r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", phone),
    ("phone", r"(?<![\d+])\+[2-9]\d(?:[ .-]?\d){6,13}(?!\d)", foreign_phone),
    ("card", r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", card),
)


def _replaced(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each of the sorted spans replaced."""
    out, last = [], 0
    for a, b, new in spans:
        out += (text[last:a], new)
        last = b
    return "".join([*out, text[last:]])


def _cards(pattern: re.Pattern, text: str, spans: list[tuple[int, int, str]]) -> Iterator[re.Match]:
    """Matches outside ``spans``; after one that was not replaced the search goes on at its next group of digits."""
    text, at = _replaced(text, [(a, b, "x" * (b - a)) for a, b, _ in spans]), 0
    while m := pattern.search(text, at):
        n = len(spans)
        yield m
        at = m.end() if len(spans) > n else m.start() + 1


def _apart(spans: list[tuple[int, int, str]], start: int, end: int) -> bool:
    """Does the range lie between the sorted spans?"""
    i = bisect(spans, (start, end))
    return (not i or spans[i - 1][1] <= start) and (i == len(spans) or spans[i][0] >= end)


def _rewriter(key: bytes) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digit = re.compile(r"[0-9]")
        patterns = [(kind, re.compile(p, re.ASCII), write, lambda v, n, kind=kind: permute(v, n, key, kind)) for kind, p, write in KINDS]
        for batch in batches:
            texts, counts = batch.column(1).to_pylist(), []
            for i, text in enumerate(texts):
                found = dict.fromkeys((k for k, *_ in KINDS), 0)
                if text and ("@" in text or digit.search(text)):
                    spans: list[tuple[int, int, str]] = []
                    for kind, pattern, write, at in patterns:
                        for m in _cards(pattern, text, spans) if kind == "card" else pattern.finditer(text) if kind != "email" or "@" in text else ():
                            if _apart(spans, *m.span()) and (new := write(m[0], at)) is not None:
                                insort(spans, (*m.span(), new))
                                found[kind] += 1
                    texts[i] = _replaced(text, spans)
                counts.append(found)
            kind = pa.struct([(k, pa.int64()) for k in dict.fromkeys(k for k, *_ in KINDS)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, kind)], ["key", "text", "replaced"])
    return run


def pseudonymise(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the text with pseudonyms, and ``replaced`` (values per kind) of every row.

    ``secret`` is the permutation's key, 1 to 64 bytes; the same one gives the same pseudonyms
    in every run.  Null texts stay null; repeated rows are rewritten each;
    other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{k}: bigint" for k in dict.fromkeys(k for k, *_ in KINDS))
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(_rewriter(secret.encode()), f"key {kind}, text string, replaced struct<{counts}>").withColumnsRenamed({"key": key, "text": text}))


def run_pseudonymise(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, under a key for trials."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), "key for trials").select("doc_id", "text", "replaced.*")
