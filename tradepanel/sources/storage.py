"""File-system helpers that work on any Hadoop-compatible store.

Folders for intermediate and published tables live under the shared folder the
cluster names in ``spark.checkpoint.dir``, never on a machine-local disk, so
that every executor (and a restarted job) sees them.  Moves and listings go
through the Hadoop ``FileSystem`` of the session, as Spark's own committers do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; a session without one is refused
    rather than falling back to a local temporary folder.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for job outputs and checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/tradepanel/{purpose}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Thin access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs.exists(p)) and bool(self._fs.getFileStatus(p).isDirectory())

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty when it does not exist)."""
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return sorted(
            str(status.getPath().getName())
            for status in self._fs.listStatus(p)
            if status.isDirectory()
        )

    def list_files(self, path: str) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return sorted(
            str(status.getPath().getName()) for status in self._fs.listStatus(p) if status.isFile()
        )

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``; the parent of ``dst`` is created first."""
        target = self._path(dst)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(src), target):
            raise OSError(f"could not move {src} to {dst}")

    def touch(self, path: str, text: str = "") -> None:
        """Create (or overwrite) a small file, used for success markers."""
        stream = self._fs.create(self._path(path), True)
        try:
            if text:
                stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def remove_own(self, path: str) -> None:
        """Delete a folder that the caller created earlier in the same run."""
        self._fs.delete(self._path(path), True)
