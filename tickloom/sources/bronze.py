"""The bronze layer: raw messages, one per line, in text files under nested directories."""

from __future__ import annotations

import time
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.settings import BronzeSettings
from tickloom.sources import filesystem
from tickloom.sources.table import create_empty_dataframe

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

# Spark's default open cost of 4 MB per file would limit each task to 32 of these small files.
SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}

# A directory modified this recently could be modified again without its mtime changing.
_MTIME_GRACE_SECONDS = 2


def scan_options(pattern: str) -> dict[str, str]:
    """Return reader options to recursively find files whose names match ``pattern``."""
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}


def read_lines(
    spark: SparkSession,
    folder: str | Sequence[str],
    pattern: str = BronzeSettings.file_pattern,
    exclude_paths: Collection[str] = (),
) -> DataFrame:
    """Read each ``line`` under one or more paths, with its file's ``file_path`` and ``flushed_at``.

    Files in ``exclude_paths``, or pruned by a filter on those two columns, are never opened. In a
    directory written by the landing job, only committed files are read.
    """
    paths = [folder] if isinstance(folder, str) else folder
    paths = [
        filesystem.escape_glob(path) for path in paths if filesystem.exists(spark, path)
    ]
    if not paths:
        return create_empty_dataframe(
            spark, "file_path string, flushed_at timestamp, line string"
        )
    lines = (
        spark.read.schema("line string").options(**scan_options(pattern)).text(paths)
    )
    if exclude_paths:
        lines = lines.filter(
            f"_metadata.file_path NOT IN ({', '.join(map(sql_text, exclude_paths))})"
        )
    return lines.selectExpr(
        "_metadata.file_path", "_metadata.file_modification_time AS flushed_at", "line"
    )


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class FolderListing(NamedTuple):
    """The ``paths`` that may contain new files, and the mtime of each leaf directory."""

    paths: list[str]
    folders: dict[str, int]


def list_changed_folders(
    spark: SparkSession, root: str, previous_mtimes: Mapping[str, int]
) -> FolderListing:
    """List paths that may have received files since ``previous_mtimes`` was recorded.

    Adding a file updates its directory's mtime regardless of the file's own, so leaf directories
    with an unchanged mtime are skipped. Stores without stable directory mtimes are always listed in
    full. For the landing job's output directory, its commit log is read instead.
    """
    if filesystem.exists(spark, f"{root}/_spark_metadata"):
        return FolderListing([root], {})
    leaf_mtimes = {}
    cutoff_ms = 1000 * (time.time() - _MTIME_GRACE_SECONDS)

    def find_changed_paths(folder: str, mtime: int) -> list[str]:
        entries = (
            []
            if previous_mtimes.get(folder) == mtime
            else filesystem.list_entries(spark, folder)
        )
        if all(entry.modified is None for entry in entries):
            if 0 < mtime < cutoff_ms:
                leaf_mtimes[folder] = mtime
            return [] if previous_mtimes.get(folder) == mtime else [folder]
        child_paths = [f"{folder}/{entry.name}" for entry in entries]
        changed_paths = [
            changed_path
            for path, entry in zip(child_paths, entries, strict=True)
            for changed_path in (
                [path]
                if entry.modified is None
                else find_changed_paths(path, entry.modified)
            )
        ]
        return [folder] if changed_paths == child_paths else changed_paths

    return FolderListing(find_changed_paths(root, 0), leaf_mtimes)


def read_partitioned(
    spark: SparkSession, folder: str, partition_types: Mapping[str, str]
) -> DataFrame:
    """Read ``line`` and ``file_path`` from Hive-style partitions typed by ``partition_types``."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"line": "string", **partition_types}.items()
    )
    if not any("=" in name for name in filesystem.list_children(spark, folder)):
        return create_empty_dataframe(spark, f"file_path string, {schema}")
    return spark.read.schema(schema).text(folder).select("_metadata.file_path", "*")


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` committed by the landing job, with its ``landing_hour`` as a string."""
    lines = read_partitioned(
        spark, folder, dict.fromkeys(HOUR_PARTITION_COLUMNS, "string")
    )
    return lines.select(
        F.concat_ws("/", *HOUR_PARTITION_COLUMNS).alias("landing_hour"), "line"
    )
