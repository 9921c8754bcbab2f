"""Relational building blocks with the semantics the panels need.

These wrap Spark operators where the default behaviour differs from what the
jobs require: joins where a missing key matches a missing key, an unpivot that
keeps NULL values, a deterministic "first row per key", and a broadcast that is
only used after the size of the small side has been checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Byte bound under which a side is broadcast on the optimizer's size estimate.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job runs).

    Without column statistics the estimate is derived from the input files
    and does not shrink through filters or aggregates, so it errs high.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it is known to be small.

    First the optimizer's size estimate is checked against ``max_bytes``
    (free); when that is too high, a small job counts at most
    ``max_rows + 1`` rows.  Above both bounds the DataFrame is returned
    unmarked, so Spark plans a shuffle join (and adaptive execution may
    still broadcast it at run time when it turns out small).
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_if_narrow(df: DataFrame, by=(), min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over the cluster when its scan yields fewer tasks than cores.

    A large input arrives as many file splits and is returned unchanged (no
    extra shuffle).  A small input stored as one unsplittable row group would
    otherwise run every narrow step that follows in a single task; it is
    hash-partitioned on ``by`` first (columns that are close to unique, so
    the spread is even).  Hashing avoids the local sort that a round-robin
    repartition performs to stay deterministic on retry.  Use it on plain
    table scans, where the check reads only file metadata; of any other plan
    it would run the shuffle stages.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, *by) if by else df.repartition(target)
    return df


def null_safe_condition(left: DataFrame, right: DataFrame, keys) -> Column:
    """``left.k <=> right.k`` for every key: a missing key matches a missing key."""
    return reduce(lambda acc, c: acc & c, [left[k].eqNullSafe(right[k]) for k in keys])


def natural_left_join(left: DataFrame, right: DataFrame, keys=None) -> DataFrame:
    """Left join on the shared column names, NULL keys matching each other.

    Without ``keys`` the join uses every column name both sides share.  The
    right-hand copies of the keys are dropped, so the result has the left
    columns followed by the other right columns.
    """
    if keys is None:
        keys = [c for c in left.columns if c in set(right.columns)]
    if not keys:
        raise ValueError("natural_left_join needs at least one shared column")
    r = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    joined = left.join(r, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in keys])


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right``; NULL matches NULL."""
    r = right.select([F.col(k).alias(f"__r_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, "left_anti")


def unpivot_keep_nulls(df: DataFrame, ids, columns, name_col: str, value_col: str) -> DataFrame:
    """One row per input row and listed column, NULL values kept.

    ``DataFrame.unpivot`` keeps NULLs (SQL ``UNPIVOT`` drops them by default);
    this is a projection with no shuffle.
    """
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def nest_groups(df: DataFrame, key: str, data_col: str = "data") -> DataFrame:
    """One row per key with the other columns packed into an array of structs.

    Each group is collected into a single row, so use it only where groups
    have a known small bound (a handful of labels over a fixed-size table).
    """
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.collect_list(F.struct(*rest)).alias(data_col))


def unnest_groups(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Expand an array-of-structs column back into rows (inverse of nesting)."""
    keep = [c for c in df.columns if c != data_col]
    return df.select(*keep, F.inline(F.col(data_col)))


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first whole row of each key under a caller-given order.

    Unlike ``dropDuplicates``, which keeps an arbitrary row, the choice is
    deterministic when ``order`` is a total order within each key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def duplicate_keys(df: DataFrame, keys, count_col: str = "n") -> DataFrame:
    """Keys occurring in more than one row, with their row count.

    The count is combined map-side before the shuffle, so a key holding a
    large share of the rows costs one partial count per task, not a hot task.
    NULL is a key value of its own.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def move_to_front(df: DataFrame, *first: str) -> DataFrame:
    """Put the named columns first and keep the others in their order."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)


def column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Select the inclusive run of columns from ``first`` to ``last`` by position."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    return df.select(cols[i : j + 1])


def map_string_columns(df: DataFrame, fn) -> DataFrame:
    """Apply a ``Column -> Column`` function to every text column, in one projection."""
    return df.select(
        [
            fn(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def union_by_name(frames) -> DataFrame:
    """Stack tables by column name; a column absent from one side is NULL there."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames) -> DataFrame:
    """Stack tables by column name and remove repeated rows."""
    return union_by_name(frames).distinct()


def distinct_near(df: DataFrame, *near) -> DataFrame:
    """The distinct rows of a table whose rows are stored in runs of equal ``near`` values.

    ``near`` are column names or functions of a row's columns, so equal rows agree in them.  Rows
    are dealt out by these values alone.  Runs then stay together, which packs wide rows much
    tighter than dealing them out by all columns does, and no task holds rows before the shuffle
    to look for repeats that are rare.
    """
    made = {f"__near_{i}": value for i, value in enumerate(near) if isinstance(value, Column)}
    keys = [*[value for value in near if isinstance(value, str)], *made]
    return df.withColumns(made).repartition(*keys).distinct().drop(*made)


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort with missing values last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def first_n(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows under an explicit order (a top-k, not a sample)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in order]).limit(n)
