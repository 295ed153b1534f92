"""Licence notices and licence expressions in texts.

One Aho-Corasick automaton finds identifier tags and notice phrases, whatever stands between their
words. The expression behind a tag ("MIT OR (Apache-2.0 AND GPL-2.0-only WITH ...)") is parsed
with the shunting-yard algorithm and evaluated to its labels and to whether its terms leave a
permissive choice.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.llm.tables import per_text, read_documents
from timelines.llm.words import NORMAL

#: Licence names whose places are counted, and their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Further notices and their labels.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
}
TAG = "spdx license identifier"

#: Identifier prefixes, their label and whether the licence is permissive.
IDENTIFIERS = {
    "agpl": ("agpl", False), "apache": ("apache", True), "bsd": ("bsd", True), "cc-by-sa": ("cc-by-sa", False),
    "cc-by-nc": ("cc-by-nc", False), "cc-by": ("cc-by", True), "cc0": ("cc0", True), "gpl": ("gpl", False),
    "isc": ("isc", True), "lgpl": ("lgpl", False), "mit": ("mit", True), "mpl": ("mpl", False),
    "unlicense": ("public-domain", True), "zlib": ("zlib", True),
}

_EXPRESSION = re.compile(rb"spdx[^0-9a-z\x80-\xff]+license[^0-9a-z\x80-\xff]+identifier[ \t]*:?[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"\(|\)|[a-z0-9.+:_-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.ArrayType(T.StringType())), T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("expressions", T.ArrayType(T.StringType())), T.StructField("permissive", T.BooleanType()),
    T.StructField("score", T.DoubleType()),
])


def postfix(expression: str) -> list[str]:
    """The expression in postfix order; reading stops where it ends being one."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in _BINDS and not operand_next:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token not in _BINDS and token not in "()" and operand_next:
            out.append(token)
            operand_next = False
        else:
            break
    if operand_next and waiting and waiting[-1] in _BINDS:
        waiting.pop()
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[set[str], bool]:
    """Labels named by the expression, and whether one can comply by permissive licences alone."""
    stack: list[tuple[set[str], bool]] = []
    for token in postfix(expression):
        if token in _BINDS:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(left)
            else:
                stack.append((left[0] | right[0], (left[1] or right[1]) if token == "or" else (left[1] and right[1])))
        else:
            known = max((p for p in IDENTIFIERS if token.startswith(p)), key=len, default=None)
            label, free = IDENTIFIERS[known] if known else (None, False)
            stack.append(({label} if label else set(), free))
    return stack[-1] if stack else (set(), False)


def _scanner():
    automaton = ahocorasick.Automaton()
    for phrase in (*NAMES, *NOTICES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan(text: bytes) -> list[tuple]:
        words = text.translate(NORMAL).split()
        # Latin-1 keeps one character per byte; all phrases are ASCII.
        line = f" {b' '.join(words).decode('latin-1')} "
        places, named, labels, tagged = [], set(), set(), False
        counted, word = 0, 0
        for end, phrase in automaton.iter(line):
            word += line.count(" ", counted, end)
            counted = end
            if phrase in NAMES:
                places.append(word - phrase.count(" ") - 1)
                named.add(NAMES[phrase])
            elif phrase == TAG:
                tagged = True
            else:
                labels.add(NOTICES[phrase])
        expressions, free = [], None
        for match in _EXPRESSION.finditer(text.lower()) if tagged else ():
            expression = match[1].decode("utf-8", "replace").strip()
            found, permissive = evaluate(expression)
            if found:
                expressions.append(expression)
                labels |= found
                free = permissive if free is None else free and permissive
        doubt = 0.4 ** min(len(places), 20) * 0.3 ** len(labels) * (0.05 if expressions else 1)
        return [(len(words), len(places), min(places, default=None), max(places, default=None), sorted(named),
                 sorted(named | labels), expressions, free, 1 - doubt)]

    return scan


def scan_licenses(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence findings of each document, in one pass without a shuffle.

    Returns one row per input row: ``id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``,
    the count and the smallest and largest start (in words) of the licence names in :data:`NAMES`;
    their ``base_labels``; all ``labels``; the tagged ``expressions``; whether they all leave a
    ``permissive`` choice (null without expressions); and ``score``, how sure it is that a licence is
    named. A null text counts as empty: no words, labels or score. Other columns are not looked at.
    """
    return per_text(documents, [id], FOUND, _scanner, text)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document in ``folder``."""
    found = scan_licenses(read_documents(spark, folder))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive")
