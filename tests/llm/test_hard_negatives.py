"""Hard negatives against a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradepanel.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(ids, labels, points) -> set:
    found = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != ids[a]]
        for p in order[labels[order] == labels[a]][:5]:
            fits = (labels[order] != labels[a]) & (80 * scores[p] <= 100 * scores[order]) & (scores[order] <= scores[p])
            found |= {(ids[a], ids[p], i + 1, ids[n], scores[p], scores[n]) for i, n in enumerate(order[fits][:5])}
    return {tuple(map(int, row)) for row in found}


@pytest.mark.parametrize("block_rows", [100, 20_000])
def test_negatives_equal_a_search_of_all_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(4)
    # Coarse components make equal scores, and a third of the rows has one vector.
    points = np.round(random.standard_normal((900, 6)) + random.standard_normal(6), 1).astype(np.float32)
    points[::3] = points[0]
    labels = random.integers(0, 4, 900)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(points, labels))]
    # Rows that take no part, a vector of another length, and an anchor that comes twice.
    odd = [(1000, None, 1), (1010, [float("nan")] * 6, 1), (1020, [None] * 6, 1), (1030, [1.0] * 6, None), (None, [1.0] * 6, 1), (1040, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    whole = np.floor(256 * points.astype(np.float64)).astype(np.int64)
    assert len(got) == len(set(got)) > 100 and set(got) == plain(np.arange(900), labels, whole)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.8, 0.1], 2), (2, [0.8, 0.1], 2)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") == 0).collect()]
    assert sorted(found) == [(0, 1, 1, 2, 58880, 52224), (0, 1, 2, 2, 58880, 52224)]
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
