"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, _label int"
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Missing values, empty, blank, repeated and very long texts, and columns with clashing names."""
    texts = [None, "", "  \n ", PROSE, PROSE, PROSE + " today", "Ünï çödé 漢字 😀\0x", "word " * 30_000, "x" * 40_000]
    rows = [(i, text, "en", "a" if i % 2 else None, None, "clash", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, PROSE, None, None, None, None, None)], SCHEMA).repartition(3)
