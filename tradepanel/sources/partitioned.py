"""Publishing and reading partitioned Parquet trees.

Two layouts are supported:

* ``"bare"``: one folder per key value, such as ``2002/are/`` (the layout of
  the published panels);
* ``"hive"``: ``year=2002/reporter_iso=are/``, which Spark discovers natively.

In both, key columns are not stored in the files.  Spark's writer only emits
the hive layout, so a publish writes with ``partitionBy`` into a staging
folder inside the root and then moves each written partition folder into
place.  Only partitions present in the new data are replaced; a replaced
folder is moved, whole, under ``_replaced/<run id>/`` rather than deleted, so
nothing outside the run's own staging folder is ever removed.  The success
marker is written last, so a tree without it is incomplete.  Folders starting
with ``_`` or ``.`` are invisible to readers.

Moves are renames on HDFS and local disks; on object stores a rename is a
copy, so prefer the hive layout there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.sources.storage import FileSystem

SUCCESS_MARKER = "_SUCCESS"
REPLACED_DIR = "_replaced"

# In the bare layout a key value must be usable verbatim as a folder name and in a file URI:
# URI-unreserved characters only, not empty and not starting with "_" or "."
# (readers skip such folders).  NULL keys are refused as well.
SAFE_KEY_PATTERN = r"^[A-Za-z0-9~-][A-Za-z0-9._~-]*$"

LAYOUTS = ("bare", "hive")


class PartitionKeyError(ValueError):
    """A partition key value cannot be published as a folder name."""


@dataclass
class PublishResult:
    root: str
    run_id: str
    written: list[tuple[str, ...]] = field(default_factory=list)
    replaced: list[tuple[str, ...]] = field(default_factory=list)
    retired: list[tuple[str, ...]] = field(default_factory=list)
    skipped: bool = False


def is_published(spark: SparkSession, root: str) -> bool:
    """True when the tree at ``root`` carries a success marker."""
    return FileSystem(spark, root).exists(f"{root}/{SUCCESS_MARKER}")


def guard_partition_keys(df: DataFrame, keys, layout: str = "bare") -> DataFrame:
    """Fail the write job on key values that the layout can't restore.

    These are NULL and empty values, and in the bare layout also ``_``/``.``-led
    values and characters that Spark escapes in folder names.

    The check is part of the write's own projection, so it costs no extra
    pass over the data.
    """
    for key in keys:
        text = F.col(key).cast("string")
        bad = text.isNull() | (~text.rlike(SAFE_KEY_PATTERN) if layout == "bare" else text == "")
        message = F.concat(
            F.lit(f"cannot publish partition key {key}="), F.coalesce(text, F.lit("NULL"))
        )
        df = df.withColumn(key, F.when(bad, F.raise_error(message)).otherwise(F.col(key)))
    return df


def folder_name(key: str, value: str, layout: str) -> str:
    return value if layout == "bare" else f"{key}={value}"


def written_partitions(fs: FileSystem, staging: str, keys) -> list[tuple[str, tuple[str, ...]]]:
    """``(relative path, key values)`` of every leaf folder Spark wrote (hive names)."""
    leaves = [("", ())]
    for key in keys:
        deeper = []
        for rel, values in leaves:
            for name in fs.list_dirs(f"{staging}/{rel}" if rel else staging):
                if name.startswith(f"{key}="):
                    path = f"{rel}/{name}" if rel else name
                    deeper.append((path, values + (name[len(key) + 1 :],)))
        leaves = deeper
    return leaves


def publish_partitioned(
    df: DataFrame,
    root: str,
    keys,
    layout: str = "bare",
    max_records_per_file: int | None = None,
    retire_unwritten: bool = False,
    retire=None,
) -> PublishResult:
    """Write ``df`` under ``root``, one folder per key combination.

    Replaces only the partitions present in ``df`` and writes the success
    marker last.  With no keys the whole dataset at ``root`` is replaced.
    The write is preceded by a rebalance on the keys: adaptive execution
    splits a partition holding a hot key into several tasks (several files)
    and merges small ones, so neither a skewed key nor thousands of tiny
    tasks reach the writer.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    keys = list(keys)
    spark = df.sparkSession
    fs = FileSystem(spark, root)
    run_id = uuid.uuid4().hex[:12]
    staging = f"{root}/_staging-{run_id}"
    history = f"{root}/{REPLACED_DIR}/{run_id}"

    data = guard_partition_keys(df, keys, layout)
    data = data.hint("rebalance", *keys) if keys else data.hint("rebalance")
    writer = data.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(staging)

    result = PublishResult(root=root, run_id=run_id)
    marker = f"{root}/{SUCCESS_MARKER}"
    if fs.exists(marker):
        fs.move(marker, f"{history}/{SUCCESS_MARKER}")

    if keys:
        for rel, values in written_partitions(fs, staging, keys):
            target_rel = "/".join(folder_name(k, v, layout) for k, v in zip(keys, values))
            target = f"{root}/{target_rel}"
            if fs.exists(target):
                fs.move(target, f"{history}/{target_rel}")
                result.replaced.append(values)
            fs.move(f"{staging}/{rel}", target)
            result.written.append(values)
        written = set(result.written)
        stale = []
        if retire_unwritten:
            stale += [values for _, values in leaf_folders(fs, root, keys, layout, None)]
        if retire:
            stale += [tuple(str(v) for v in values) for values in retire]
        for values in dict.fromkeys(stale):
            if values in written:
                continue
            rel = "/".join(folder_name(k, v, layout) for k, v in zip(keys, values))
            if fs.exists(f"{root}/{rel}"):
                fs.move(f"{root}/{rel}", f"{history}/{rel}")
                result.retired.append(values)
    else:
        for name in fs.list_files(root):
            if not name.startswith(("_", ".")):
                fs.move(f"{root}/{name}", f"{history}/{name}")
        for name in fs.list_files(staging):
            if not name.startswith(("_", ".")):
                fs.move(f"{staging}/{name}", f"{root}/{name}")
    fs.remove_own(staging)
    fs.touch(marker, run_id)
    return result


def leaf_folders(fs: FileSystem, root: str, keys, layout: str, where) -> list[tuple[str, tuple]]:
    """Visible leaf folders of the tree whose key values pass ``where``.

    Listing walks only into folders that pass the filter of their level, so
    the files of other folders are never listed or opened.
    """
    leaves = [("", ())]
    for key in keys:
        test = (where or {}).get(key)
        deeper = []
        for rel, values in leaves:
            for name in fs.list_dirs(f"{root}/{rel}" if rel else root):
                if name.startswith(("_", ".")):
                    continue
                if layout == "hive":
                    if not name.startswith(f"{key}="):
                        continue
                    value = name[len(key) + 1 :]
                else:
                    value = name
                if test is not None and not test(unquote(value) if layout == "hive" else value):
                    continue
                deeper.append((f"{rel}/{name}" if rel else name, values + (value,)))
        leaves = deeper
    return leaves


def read_partitioned(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    keys,
    layout: str = "bare",
    where: dict | None = None,
) -> DataFrame:
    """Read a published tree back with its keys restored from folder names.

    ``schema`` is the full output schema, keys included; key columns are
    cast from the folder names to their type in it.  ``where`` maps a key to
    a predicate on the folder value; folders failing it are not opened.  Only
    files in leaf folders at the depth of the keys are read, so stray files
    elsewhere in the tree are ignored.  An empty selection returns no rows
    with the full schema.
    """
    keys = list(keys)
    fs = FileSystem(spark, root)
    data_schema = T.StructType([f for f in schema.fields if f.name not in keys])
    if not keys:
        return spark.read.schema(data_schema).parquet(root)
    leaves = leaf_folders(fs, root, keys, layout, where)
    if not leaves:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{rel}" for rel, _ in leaves]
    if layout == "hive":  # Spark restores the keys itself, in the types of the schema
        return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)
    df = spark.read.schema(data_schema).parquet(*paths)
    parts = F.split(F.col("_metadata.file_path"), "/")
    depth = len(keys)
    key_cols = {}
    types = {f.name: f.dataType for f in schema.fields}
    for i, key in enumerate(keys):
        key_cols[key] = F.element_at(parts, -(depth - i) - 1).cast(types[key]).alias(key)
    return df.select(*[key_cols[f.name] if f.name in key_cols else F.col(f.name) for f in schema.fields])
