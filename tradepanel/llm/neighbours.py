"""Nearest neighbours by inner product, found with a hash-prefix forest.

A tree is a sorted array of long hash strings, one bit for each side of a random
hyperplane.  Vectors that share a long prefix with a query are likely to be near it.
A search descends to the longest prefix that each tree has in common with the query,
and then ascends in all trees at the same time, one bit after another, until the
ranges below the shared prefixes hold enough candidates, the query itself not counted.
All candidates are scored exactly.

The vectors of each length are dealt into blocks of bounded size, each with a forest of
its own that is built once; the queries stream through it.  The share of a block that is
looked at is the same at every size.  It is large by default, because vectors without any
structure allow no less: with 64 independent dimensions, a recall of 0.9 needs about half
of them.  Clustered vectors reach it with far smaller shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.llm.storage import materialise
from tradepanel.llm.vector_blocks import is_usable, matrix, search_blocks
from tradepanel.sources.tables import read_table

TREES = 24
BITS = 24
#: Candidates (a vector counts once for each tree that finds it) per vector of the block.
SHARE = 0.9
BLOCK_ROWS = 50_000
#: Queries searched together; their scores bound the memory.
QUERY_ROWS = 2_000


class Forest:
    """Sorted hash strings of a block of vectors, for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        random = np.random.default_rng(7)
        self.vectors, self.bits = vectors, bits
        self.planes = random.standard_normal((trees, vectors.shape[1], bits))
        self.centre = vectors.mean(axis=0)
        hashes = self._hash(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.hashes = np.take_along_axis(hashes, self.order, axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        place = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors - self.centre) @ planes > 0) @ place for planes in self.planes])

    def search(self, queries: np.ndarray, least: np.ndarray, k: int):
        """Yield ``(query numbers, vector numbers)``: at least the ``k`` best candidates of each tree.

        The search for a query ends when the trees together hold its number of ``least``
        candidates and one tree holds ``k`` different ones, or all vectors.
        """
        hashes = self._hash(queries)
        low, high = np.zeros((2, *hashes.shape), np.int64)
        pending = np.ones(len(queries), bool)
        for shared in range(self.bits, -1, -1):
            rest = self.bits - shared
            for tree, own in enumerate(self.hashes):
                prefix = hashes[tree, pending] >> rest << rest
                low[tree, pending] = np.searchsorted(own, prefix)
                high[tree, pending] = np.searchsorted(own, prefix + (1 << rest))
            pending &= ((high - low).sum(axis=0) < least) | ((high - low).max(axis=0) < k)
            if not pending.any():
                break
        for tree, order in enumerate(self.order):
            # Queries below the same prefix share their candidates.
            ranges, which = np.unique(np.stack([low[tree], high[tree]], axis=1), axis=0, return_inverse=True)
            for i, (start, end) in enumerate(ranges.tolist()):
                asked = np.flatnonzero(which == i)
                if end == start:
                    continue
                found = order[start:end]
                for part in np.array_split(asked, -(-len(asked) * len(found) // (1 << 21))):
                    scores = queries[part] @ self.vectors[found].T
                    if len(found) > k:
                        worst = np.partition(scores, -k, axis=1)[:, -k]
                        row, column = np.nonzero(scores >= worst[:, None] - 1e-9)
                    else:
                        row, column = np.divmod(np.arange(scores.size), len(found))
                    yield part[row], found[column]


def _search(share: float, k: int):
    """A search of a block for :func:`search_blocks`: the ``k`` nearest of each query."""

    def build(block: pa.Table):
        ids, points = block["id"].to_numpy(), matrix(block["vector"])
        forest = Forest(points)

        def search(asked: pa.RecordBatch) -> pa.RecordBatch:
            parts = [few(asked.slice(start, QUERY_ROWS)) for start in range(0, len(asked), QUERY_ROWS)]
            columns = [pa.array(np.concatenate(column)) for column in zip(*parts)]
            return pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])

        def few(asked: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            query_ids, queries = asked.column("id").to_numpy(), matrix(asked.column("vector"))
            # A query that is in the block finds itself once in each tree.
            least = int(share * len(ids)) + 1 + TREES * np.isin(query_ids, ids)
            pairs = [a * len(ids) + b for a, b in forest.search(queries, least, k + 1)]
            query, found = np.divmod(np.unique(np.concatenate(pairs)), len(ids))
            query, found = (x[query_ids[query] != ids[found]] for x in (query, found))
            steps = range(0, max(1, len(query)), 65536)
            scores = np.concatenate([(queries[query[i : i + 65536]] * points[found[i : i + 65536]]).sum(axis=1) for i in steps])
            order = np.lexsort((ids[found], -scores, query))
            query, found, scores = query[order], found[order], scores[order]
            keep = np.arange(len(query)) - np.searchsorted(query, query) < k
            return query_ids[query[keep]], ids[found[keep]], scores[keep]

        return search

    return build


def nearest(
    vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", share: float = SHARE
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best found for each row that ``is_query`` holds for.

    Rows take no part if their id or vector is missing, or the vector is zero or holds
    missing or infinite numbers.  A query is compared with vectors of its own length,
    never with itself; ties go to the smaller id.
    """
    values = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & is_usable(values) & F.coalesce(F.exists(values, lambda x: x != 0), F.lit(False))
    named = (F.col(id_col).cast("long").alias("id"), values.alias("vector"))
    queries = vectors.where(usable & F.coalesce(is_query, F.lit(False))).select(*named)
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest.
    first = Window.partitionBy("vector").orderBy("id")
    indexed = materialise(
        vectors.where(usable).select(*named)
        .withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1).drop("copy"),
        "neighbour-vectors",
    )
    found = search_blocks(indexed, queries, _search(share, k), "query_id long, id long, score double", BLOCK_ROWS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings", ("vec_id", "embedding")), F.col("vec_id") % 20 == 0)
