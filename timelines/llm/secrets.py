"""Credentials in texts: known forms, and random-looking strings found by statistical tests.

A string that could encode a key is tested for randomness in the alphabet that it seems to use:
even use of the alphabet (chi-squared), runs above and below its middle, and correlation of
neighbours. Keys pass such tests and other strings mostly fail, but short ones pass by chance. A
first pass therefore counts the p-values of all strings by alphabet and length; from how many
large p-values there are follows how many strings are truly random, and from that, per alphabet
and length, which p-value still keeps the share of false finds under a set rate.
"""

from __future__ import annotations

import functools
import math
import random
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.llm.tables import per_text, read_documents

#: Kinds of known forms, in report order: pattern, and the group and length that make a match count.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Kind of a find that only the tests make.
RANDOM = "random"
SHORTEST = 20
BINS = 50

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets that encodings use, smallest first.
ALPHABETS = {
    "hex": _DIGITS + "abcdef", "HEX": _DIGITS + "ABCDEF", "base32": _UPPER + "234567", "base36": _DIGITS + _LOWER,
    "BASE36": _DIGITS + _UPPER, "base62": _DIGITS + _UPPER + _LOWER, "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_PLACES = {name: {c: i for i, c in enumerate(chars)} for name, chars in ALPHABETS.items()}
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % SHORTEST)
_SPAN = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def alphabet(string: str) -> str | None:
    """The smallest alphabet holding the string; none without both a digit and a letter."""
    used = set(string)
    if not (used & set(_DIGITS) and used & set(_UPPER + _LOWER)):
        return None
    return next((name for name, places in _PLACES.items() if used <= places.keys()), None)


def randomness(string: str, name: str) -> float:
    """P-value of the string being drawn evenly and independently from the alphabet.

    The smallest of the three tests' p-values, corrected for there being three.
    """
    size, n = len(_PLACES[name]), len(string)
    values = np.fromiter(map(_PLACES[name].__getitem__, string), np.float64, n)
    counts = np.bincount(values.astype(int), minlength=size)
    chi = ((counts - n / size) ** 2).sum() * size / n
    # Wilson and Hilferty: the cube root of a chi-squared value is nearly normal.
    spread = 2 / (9 * (size - 1))
    uneven = 0.5 * math.erfc(((chi / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    high = values >= size / 2
    above = int(high.sum())
    below = n - above
    if not above or not below:
        return 0.0
    expected = 2 * above * below / n + 1
    variance = max((expected - 1) * (expected - 2) / (n - 1), 1e-9)
    runs = math.erfc(abs(1 + np.count_nonzero(np.diff(high)) - expected) / math.sqrt(2 * variance))
    centred = values - values.mean()
    serial = math.erfc(abs((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum()) * math.sqrt(n / 2))
    return min(1.0, 3 * min(uneven, runs, serial))


def _length_class(n: int) -> int:
    return min(int(math.log2(n / SHORTEST) * 2), 8)


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of each match of :data:`FORMS`, by start, then kind."""
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items())
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _candidates(text: str, known: list[tuple[str, int, int]]):
    """Alphabet, p-value, start and end of each testable string outside the known forms."""
    # Known spans are in order of their start; of those that start before a string ends, the furthest end counts.
    starts, ends = [start for _, start, _ in known], list(accumulate((end for _, _, end in known), max))
    for m in _CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if not (before and ends[before - 1] > m.start()) and (name := alphabet(m[0])):
            yield name, randomness(m[0], name), m.start(), m.end()


@functools.cache
def drawn_shares(name: str, length: int, draws: int = 1000) -> np.ndarray:
    """Share of random strings of an alphabet and length class whose p-value is in a bin or above it."""
    draw = random.Random(f"{name} {length}")
    low, high = (math.ceil(SHORTEST * 2 ** (n / 2)) for n in (length, length + 1))
    letters = list(_PLACES[name])
    bins = [min(int(randomness("".join(draw.choices(letters, k=draw.randrange(low, high))), name) * BINS), BINS - 1) for _ in range(draws)]
    return np.bincount(bins, minlength=BINS)[::-1].cumsum()[::-1] / draws


def fit_limits(documents: DataFrame, false_rate: float = 0.05, text: str = "text") -> dict[tuple[str, int], float]:
    """Per alphabet and length class, the smallest p-value at which a string is taken for a key.

    Counts the p-values of every string in every text; what comes to the driver is one count per
    alphabet, length class and p-value bin, at most 3,600 numbers whatever the input.
    """
    fields = T.StructType([T.StructField("alphabet", T.StringType()), T.StructField("length", T.IntegerType()),
                           T.StructField("bin", T.IntegerType())])

    def start():
        def tested(value: bytes):
            value = value.decode("utf-8", "replace")
            return [(name, _length_class(b - a), min(int(p * BINS), BINS - 1))
                    for name, p, a, b in _candidates(value, known_forms(value))]
        return tested

    counts: dict[tuple[str, int], np.ndarray] = {}
    for name, length, at, n in per_text(documents, [], fields, start, text).groupBy("alphabet", "length", "bin").count().collect():
        counts.setdefault((name, length), np.zeros(BINS))[at] = n
    limits = {}
    for key, seen in counts.items():
        kept = seen[::-1].cumsum()[::-1]
        # Only random strings have p-values above one half; how many lie elsewhere is known from drawn ones.
        drawn = drawn_shares(*key)
        chance = seen[BINS // 2:].sum() / drawn[BINS // 2] * drawn
        good = np.flatnonzero((kept > 0) & (kept - chance <= false_rate * kept))
        if len(good):
            limits[key] = float(good[0] / BINS)
    return limits


def _finder(limits: dict[tuple[str, int], float]):
    def find(text: str) -> tuple[list, list]:
        known = known_forms(text)
        more = [(RANDOM, a, b) for name, p, a, b in _candidates(text, known)
                if p >= limits.get((name, _length_class(b - a)), 2.0)]
        order = [*FORMS, RANDOM]
        return known, sorted(known + more, key=lambda s: (s[1], order.index(s[0])))
    return find


def scan_secrets(documents: DataFrame, id: str = "doc_id", text: str = "text", false_rate: float = 0.05) -> DataFrame:
    """Places of credentials in each document.

    Returns one row per input row: ``id``, ``known`` (spans of the forms in :data:`FORMS`) and
    ``spans`` (those and the random strings), each an array of kind, start and end in characters,
    end exclusive. A null text counts as empty and has no spans.
    """
    find = _finder(fit_limits(documents, false_rate, text))
    fields = T.StructType([T.StructField("known", _SPAN), T.StructField("spans", _SPAN)])
    return per_text(documents, [id], fields, lambda: lambda value: [find(value.decode("utf-8", "replace"))], text)


def mask_secrets(documents: DataFrame, text: str = "text", false_rate: float = 0.05, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every credential in ``text`` replaced by ``mask``.

    Overlapping spans are masked as one. Texts without credentials stay as they are; null becomes empty.
    """
    find = _finder(fit_limits(documents, false_rate, text))

    def start():
        def masked(value: bytes):
            value = value.decode("utf-8", "replace")
            parts, at = [], 0
            for _, a, b in find(value)[1]:
                if a >= at:
                    parts += [value[at:a], mask]
                at = max(at, b)
            return [("".join(parts) + value[at:],)]
        return masked

    keep = [c for c in documents.columns if c != text]
    name = "__masked"
    out = per_text(documents, keep, T.StructType([T.StructField(name, T.StringType())]), start, text)
    return out.withColumnRenamed(name, text).select(*documents.columns)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document in ``folder``."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id", *map(count, FORMS), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
