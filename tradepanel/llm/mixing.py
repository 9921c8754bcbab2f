"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the whole corpus in proportion to its weight, up to a
limit of copies; what a source can't take is shared among the others.  Every row of a
source then expects the same number of copies, its source's target over its size.  The
rows of a source stand in one line, the expected copies are summed along it, one random
offset is added to all sums, and a row is taken once for each whole number that its part
of the line crosses.

The line is ordered by size, so each taken row stands for rows of about its own size,
and what a source gives differs from its target by less than its largest row.  A row
is never taken more often than the limit, rounded up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.llm.storage import materialise
from tradepanel.operators.relational import bounded_broadcast
from tradepanel.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: More sources than this are joined by a shuffle.
BROADCAST_SOURCES = 1_000_000
# monotonically_increasing_id counts the rows of a partition in its lower 33 bits.
PARTITION_BITS = 33


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, limit: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    The sources, in code-point order with a missing name last, have the ``weights`` in
    turn.  The targets add up to the size of all sources and are in proportion to the
    weights, except that none exceeds ``limit`` times its source's size.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    # Sources reach their limit in the order of limit over weight.  The level is the target
    # of weight 1 after the full sources are served, the greatest one of this order.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * limit)
        .withColumn("level", left / open_weight)
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "most", "level")
    )


def mix_sources(
    rows: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
    weights=WEIGHTS, limit: int = MOST_COPIES, seed: int = 11,
) -> DataFrame:
    """``rows`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``size`` is a whole number; a missing one counts as 0.  Sources, missing ones
    together, are weighed as in :func:`source_targets`.  All columns of ``rows`` travel
    through one sort, so select what is needed; columns with the four new names are
    refused.  Equal rows are each considered, rows without an id too, and a run over the
    same rows takes the same ones.
    """
    if clash := {"size", "source_size", "target", "copies"} & set(rows.columns):
        raise ValueError(f"the mix adds columns that the rows already have: {sorted(clash)}")
    names = [F.col(c).alias(f"_{i}") for i, c in enumerate(rows.columns)]
    # Written first, because the sort reads its input twice.
    kept = materialise(
        rows.select(
            *names, F.col(source_col).alias("source"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffled"), F.col(id_col).alias("id"),
        ),
        "mixing-rows",
    )
    # One sort puts all sources end to end; the key is unique, so a large source fills many tasks.
    line = materialise(
        kept.orderBy(F.col("source").asc_nulls_last(), "size", "shuffled", "id")
        .withColumn("place", F.monotonically_increasing_id()),
        "mixing-line",
    )
    part = F.shiftright("place", PARTITION_BITS)
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = line.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier("part")), F.lit(0)).alias("part_start"))
    sources = line.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = source_targets(sources, weights, limit).select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.coalesce(F.sum("n").over(earlier(F.col("source").asc_nulls_last())), F.lit(0)).alias("source_start"),
    )
    sources = materialise(sources, "mixing-sources")
    # A multiple of 1/1024 stays exact when it is added to a large sum.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1024)) / 1024
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    position = F.col("part_start") + F.col("place").bitwiseAND((1 << PARTITION_BITS) - 1) - F.col("source_start")
    return (
        line.join(F.broadcast(parts), part == F.col("part"))  # one row for each task of the sort
        .join(bounded_broadcast(sources, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", F.floor((position + 1) * expected + offset) - F.floor(position * expected + offset))
        .select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(rows.columns)], "size", "source_size", "target", "copies")
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The rows of the mix: each row of :func:`mix_sources` as often as its ``copies`` say."""
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).where(F.col("copies") > 0).drop("copy")


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents", ("doc_id", "text", "source"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(sized, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
