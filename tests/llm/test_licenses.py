import re

import pytest

from timelines.llm import licenses

NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts = [(i, label) for name, label in NAMES.items() for i in range(len(words))
              if words[i:i + name.count(" ") + 1] == name.split()]
    places = [i for i, _ in starts]
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted({x for _, x in starts})


def test_matches_word_by_word_search(spark, odd_documents):
    texts = ["MIT License mit license", "the Apache-License, CC BY cc by", "cc é by", "GNU General\nPublic (License)",
             "submit license", "gnu general public license apache license", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        odd_documents.select("doc_id", "text"))
    found = licenses.scan_licenses(docs.selectExpr("text as doc_id", "text")).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == brute(row.doc_id)
        assert 0 <= row.score <= 1


@pytest.mark.parametrize("expression, labels, permissive", [
    ("MIT", {"mit"}, True),
    ("MIT OR GPL-2.0-only AND Apache-2.0", {"mit", "gpl", "apache"}, True),
    ("(MIT OR GPL-2.0-only) AND LGPL-3.0", {"mit", "gpl", "lgpl"}, False),
    ("GPL-2.0 WITH Classpath-exception-2.0 OR BSD-3-Clause", {"gpl", "bsd"}, True),
    ("AND OR )(", set(), False),
    ("MIT AND", {"mit"}, True),
    ("((MIT", {"mit"}, True),
])
def test_expressions(expression, labels, permissive):
    assert licenses.evaluate(expression) == (labels, permissive)


def test_tags_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "# SPDX-License-Identifier: MIT OR GPL-3.0\nprose")], "doc_id long, text string")
    row = licenses.scan_licenses(docs).first()
    assert (row.labels, row.expressions, row.permissive, row.n_base) == (["gpl", "mit"], ["mit or gpl-3.0"], True, 0)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
