"""Searching all vectors of a table for many queries, block by block.

The vectors are dealt into blocks of bounded size.  A task holds one block at a time: it
builds an index of the block once, and the queries then stream through it.  So a vector
travels once, however many queries there are, a query once for each block, and memory is
bounded by the block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm.storage import map_batches, materialise


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_blocks(vectors: DataFrame, queries: DataFrame, build, schema: str, block_rows: int) -> DataFrame:
    """What a search returns for every query and every block of vectors of the query's length.

    Both tables have the columns ``id`` and ``vector`` and any others.  ``build`` takes a
    block as a ``pyarrow.Table`` and returns a function that turns a batch of queries into a
    batch of results in ``schema``.
    """
    size = F.size("vector").alias("size")
    held = vectors.groupBy(size).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    shorter = Window.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("blocks").over(shorter), F.lit(0)).cast("int").alias("first")
    lengths = materialise(held.select("size", "blocks", first), "vector-lengths")
    blocks = lengths.agg(F.sum("blocks")).first()[0] or 1
    own = F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1))
    stored = vectors.withColumn("size", size).join(lengths, "size").withColumn("block", own).withColumn("asks", F.lit(False))
    asked = queries.withColumn("size", size).join(lengths, "size").withColumn("block", every).withColumn("asks", F.lit(True))
    rows = stored.unionByName(asked, allowMissingColumns=True).drop("size", "blocks", "first")

    def run(batches):
        block, parts, search = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("block", "asks")])
            cuts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if keys[0, start] != block:
                    block, parts, search = keys[0, start], [], None
                if not keys[1, start]:
                    parts.append(batch.slice(start, end - start))
                    continue
                if parts:
                    search, parts = build(pa.Table.from_batches(parts)), []
                yield search(batch.slice(start, end - start))

    return map_batches(rows.repartitionById(blocks, "block").sortWithinPartitions("block", "asks"), run, schema)
