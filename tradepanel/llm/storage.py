"""What jobs of several steps share: Python tasks, intermediate tables, running totals."""

from __future__ import annotations

import tempfile
import zipfile
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import tradepanel
from tradepanel.sources.storage import FileSystem, fresh_dir

PACKAGE = "tradepanel_code.zip"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def share_code(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per session, as ``--py-files`` does.

    Tasks in Python then run on executors that have no copy of it installed.
    """
    context, source = spark.sparkContext, Path(tradepanel.__file__).parent
    if source.is_dir() and not any(file.endswith(PACKAGE) for file in context.listFiles):
        package = Path(tempfile.mkdtemp(prefix="tradepanel-")) / PACKAGE
        with zipfile.ZipFile(package, "w") as archive:
            for file in sorted(source.rglob("*.py")):
                archive.write(file, file.relative_to(source.parent))
        context.addPyFile(str(package))


def map_batches(df: DataFrame, task, schema) -> DataFrame:
    """``df.mapInArrow(task, schema)`` for tasks that use this package."""
    share_code(df.sparkSession)
    return df.mapInArrow(task, schema)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Delete the tables that :func:`materialise` writes inside this block when it ends.

    Only results that are written elsewhere, or with ``keep``, may be used after it.
    """
    outer = _written.set([])
    try:
        yield
        for path in _written.get():
            FileSystem(spark, path).remove_own(path)
    finally:
        _written.reset(outer)


def materialise(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    The next steps start from the table instead of repeating the work, also
    when an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    if not keep and _written.get() is not None:
        _written.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def running_total(
    df: DataFrame, name: str, within: list[str], order: list[str], weight: Column | None = None, buckets: int = 512
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (1 if not given) over the earlier rows of the same key.

    Earlier is by a hash of the ``order`` columns, which together must be
    unique within a key (rows that are equal in them are interchangeable).  A key
    that holds most rows is dealt into ``buckets``; only the totals of the buckets
    meet in one place, so no task sorts all rows of a key.
    """
    rows = df.withColumn("_w", F.lit(1).cast("long") if weight is None else weight.cast("long"))
    rows = rows.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    totals = rows.groupBy(*within, "_bucket").agg(F.sum("_w").alias("_sum"))
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*within, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = (
        Window.partitionBy(*within, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
        .join(base, [*within, "_bucket"])
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .select(*df.columns, name)
    )
