"""Versioned table folders: atomic replacement on plain Parquet storage.

A table folder holds one sub-folder per version, ``v=000001``, ``v=000002``
and so on.  A writer fills the next free version with an ordinary Spark write
and then drops a ``_COMMITTED`` marker into it; readers take the newest
version that carries the marker.  So a replacement becomes visible in one
step, a write that dies half-way (lost executors, a failed validation) is
never seen, and a rerun simply writes the next version.  Nothing is deleted:
older versions stay until an operator prunes them.

File-system access goes through the Hadoop ``FileSystem`` of the session, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import os
import re
import shutil
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from greenledger.llm.shipping import map_batches

COMMIT_MARKER = "_COMMITTED"
_VERSION = re.compile(r"^v=(\d+)$")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """(path, modification time, length) of a file or folder, or None when absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    st = fs.getFileStatus(p)
    return (str(st.getPath()), int(st.getModificationTime()), int(st.getLen()))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (replacing one that exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(version number, committed) of every version folder under ``root``, ascending.

    Two listings: the version folders, and the commit markers found by one glob.
    """
    numbers = [int(m.group(1)) for m in (_VERSION.match(n) for n in children(spark, root)) if m]
    if not numbers:
        return []
    fs, p = _fs_path(spark, f"{root.rstrip('/')}/v=*/{COMMIT_MARKER}")
    found = fs.globStatus(p) or []
    committed = {
        int(m.group(1))
        for m in (_VERSION.match(st.getPath().getParent().getName()) for st in found)
        if m
    }
    return sorted((n, n in committed) for n in numbers)


def version_path(root: str, number: int) -> str:
    """Folder of version ``number`` under ``root``."""
    return f"{root.rstrip('/')}/v={number:06d}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    committed = [n for n, ok in versions(spark, root) if ok]
    return version_path(root, committed[-1]) if committed else None


def is_versioned(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds version folders."""
    return any(_VERSION.match(n) for n in children(spark, root))


def mark_committed(spark: SparkSession, version: str) -> None:
    """Make a written version folder visible to readers."""
    touch(spark, f"{version.rstrip('/')}/{COMMIT_MARKER}")


def commit_version(
    spark: SparkSession,
    root: str,
    df: DataFrame,
    write: Callable[[DataFrameWriter, str], None] | None = None,
    accept: Callable[[], bool] | None = None,
    defer: bool = False,
) -> str | None:
    """Write ``df`` as the next version of ``root`` and commit it.

    ``write(writer, path)`` performs the write (Parquet by default).  After
    the write, ``accept()`` may veto the commit (for instance when a metric
    observed during the write shows bad rows); a vetoed version stays
    uncommitted and invisible.  With ``defer`` the version is written but left
    for the caller to commit with :func:`mark_committed`, so several tables can
    become visible together.  Returns the written folder, or None when vetoed.
    """
    taken = [n for n, _ in versions(spark, root)]
    target = version_path(root, (taken[-1] if taken else 0) + 1)
    writer = df.write.mode("errorifexists")
    if write is None:
        writer.parquet(target)
    else:
        write(writer, target)
    if accept is not None and not accept():
        return None
    if not defer:
        mark_committed(spark, target)
    return target


def joins_files(spark: SparkSession, path: str) -> bool:
    """Whether :func:`join_files` works at ``path``: on local disks and shared folders, where tasks can write at any place in a file."""
    return _fs_path(spark, path)[0].getUri().getScheme() == "file"


def _copy_to_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each listed file into the joined one, from byte ``begin`` on."""
    for batch in batches:
        for source, target, begin in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            with open(source, "rb") as own, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as joined:
                joined.seek(begin)
                shutil.copyfileobj(own, joined, 1 << 20)
        yield batch


def join_files(spark: SparkSession, folders: Sequence[str], target: str) -> None:
    """Join the part files in ``folders``, in the order of their names, into the new file ``target``; each is copied by a task of its own."""
    rows, begin = [], 0
    to = _fs_path(spark, target)[1].toUri().getPath()
    for folder in folders:
        fs, p = _fs_path(spark, folder)
        parts = [s for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
        # Numbers of more than five digits are longer, so names alone would not be in order.
        for s in sorted(parts, key=lambda s: (int(s.getPath().getName().split("-")[1]), s.getPath().getName())):
            rows.append((s.getPath().toUri().getPath(), to, begin))
            begin += s.getLen()
    schema = "source string, target string, begin long"
    places = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), schema)
    map_batches(places, _copy_to_place, schema).write.format("noop").mode("overwrite").save()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move the file ``source`` to ``target`` in one step, in place of any file there; parent folders are created."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs, to = _fs_path(spark, target)
    fs.mkdirs(to.getParent())
    if fs.getUri().getScheme() == "file":
        # Hadoop's plain local rename also takes away the checksums of the file that was there; the session's may refuse to replace one.
        local = hadoop.LocalFileSystem()
        local.initialize(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        if not local.rename(hadoop.Path(source), to):
            raise OSError(f"can't move {source} to {target}")
        return
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(hadoop.Path(source)), fs.makeQualified(to), overwrite)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
