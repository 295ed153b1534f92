"""Rows that every corpus operator has to cope with."""

import pytest

#: Made-up texts: empty, null, one word, odd white space, repeats, non-ASCII and a very long one.
ODD_TEXTS = [None, "", " \t\n", "word", "double  space  here ", "\nline\n\nline end\x85", "Größe é 漢字 \U0001f600 x",
             "same text as the next row", "same text as the next row", "a b c " * 40_000, "x" * 700_000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: odd texts, repeated and null ids, and columns named like results."""
    rows = [(i // 2 if i % 5 else None, t, "en", None if i % 3 == 0 else f"s{i % 2}", 0, "x", 1.5)
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, labels string, score double")
