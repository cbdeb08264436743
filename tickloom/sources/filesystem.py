"""Path and small-file utilities backed by the Hadoop FileSystem that Spark uses for each path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession

_SCHEME_AND_AUTHORITY = re.compile(r"([A-Za-z][\w+.-]*:(//[^/]*)?)?")


class Entry(NamedTuple):
    """A directory entry. ``modified`` is epoch milliseconds for a directory and None for a file."""

    name: str
    modified: int | None


@lru_cache
def _get_java_member(context: SparkContext, name: str):
    """Look up a Java class or static method. Cached because lookups cost more than most calls."""
    return attrgetter(name)(context._jvm)


@lru_cache
def _get_filesystem(context: SparkContext, root: str):
    hadoop_path = _get_java_member(context, "org.apache.hadoop.fs.Path")(root)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())


def _resolve_path(spark: SparkSession, path: str):
    context = spark.sparkContext
    root = _SCHEME_AND_AUTHORITY.match(path)[0] + "/"
    return _get_filesystem(context, root), _get_java_member(
        context, "org.apache.hadoop.fs.Path"
    )(path)


def _list_statuses(spark: SparkSession, folder: str) -> dict:
    """Return the ``FileStatus`` of each non-hidden entry in a directory, keyed by name."""
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    named_statuses = ((status.getPath().getName(), status) for status in statuses)
    return {name: status for name, status in named_statuses if name[0] not in "._"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """List names in a directory that Spark doesn't treat as hidden; empty if it doesn't exist."""
    return list(_list_statuses(spark, folder))


def list_entries(spark: SparkSession, folder: str) -> list[Entry]:
    """List the same entries as ``list_children``, with each subdirectory's modification time."""
    return [
        Entry(name, status.getModificationTime() if status.isDirectory() else None)
        for name, status in _list_statuses(spark, folder).items()
    ]


def files_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, hadoop_path = _resolve_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_line(spark: SparkSession, path: str) -> str:
    """Read the line written by ``write_line``; empty if the file is missing or partly written."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else ""


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Create or overwrite a file with a single line of text."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory and delete it on exit unless the block raises."""
    temp_dir = f"{parent}/_work-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)


@contextmanager
def lent(spark: SparkSession, targets: Mapping[str, str]) -> Iterator[None]:
    """Copy each file to its target, which must not exist, and delete the copies on normal exit."""
    copy = _get_java_member(spark.sparkContext, "org.apache.hadoop.fs.FileUtil.copy")
    copied_files = []
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for source, target in targets.items():
        copy(
            *_resolve_path(spark, source),
            *_resolve_path(spark, target),
            False,
            False,
            hadoop_conf,
        )
        copied_files.append(_resolve_path(spark, target))
    yield
    for fs, hadoop_path in copied_files:
        fs.delete(hadoop_path, False)
