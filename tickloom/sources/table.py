"""Partitioned, clustered Parquet tables with upserts and crash-safe atomic commits.

Tables are Hive-style ``column=value`` directories that any engine can read. A write is staged in a
hidden directory, committed by a one-line intent file, and only then published to the table. While
the intent is pending, reads take the changed partitions from the staging directory, and the next
writer completes the commit, so a partial write is never visible. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.ranges import TimeRange, in_ranges
from tickloom.functions.times import DAY, EPOCH, HOUR, from_micros
from tickloom.session import checkpoint, session_settings
from tickloom.sources import filesystem

WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no min/max statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # AQE is required to split a skewed pair across files and to coalesce small partitions.
    "spark.sql.adaptive.enabled": "true",
}
FILE_BYTES = 128 * 1024 * 1024
PERIOD = "period"

_LAST_DAY = date.max.toordinal()
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) blank) LIMIT 0"
    )


@dataclass(frozen=True)
class Layout:
    """The schema and physical layout of a table.

    ``key`` is the primary key and must determine a row's partition. Within a partition, rows are
    clustered by ``cluster_by`` and sorted by ``time``. ``rebalance`` shuffles new rows to produce
    well-sized files. Tick-level tables disable it because the upstream shuffle or scan has already
    sized the tasks.

    ``period_hours`` splits each date into subpartitions such as ``2026-03-01/period=06``, so that a
    correction rewrites only the affected hours. ``spare_files`` enables auto-compaction: a
    partition is compacted once appends leave that many excess files per file that its size
    requires. This bounds the write amplification per appended file, regardless of partition size.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    time: str
    cluster_by: tuple[str, ...] = ("pair",)
    partition_by: str = "event_date"
    rebalance: bool = True
    period_hours: int | None = None
    spare_files: int | None = None

    @property
    def fields(self) -> list[list[str]]:
        return [column_ddl.split() for column_ddl in self.schema.split(",")]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def levels(self) -> list[str]:
        """The partition column names, in directory nesting order."""
        return [self.partition_by, PERIOD] if self.period_hours else [self.partition_by]

    @property
    def period(self) -> Column:
        """The start hour of a row's period, zero-padded to two digits."""
        hours = self.period_hours or 24
        start_hour = (
            f"pmod(unix_micros({self.time}), {DAY}) div {hours * HOUR} * {hours}"
        )
        return F.expr(f"lpad(string({start_hour}), 2, '0')")

    @property
    def partition(self) -> Column:
        """The name of a row's partition."""
        value = F.col(self.partition_by).cast("string")
        return (
            F.concat(value, F.lit(f"/{PERIOD}="), self.period)
            if self.period_hours
            else value
        )


class CommitIntent(NamedTuple):
    """A commit record: the staging directory and the partitions to overwrite."""

    folder: str
    replaced: list[str]


class Table:
    """A Parquet table with the given layout, stored in its own directory under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.path = f"{self.root}/{layout.name}"

    def partitions(self, candidates: Collection[str] | None = None) -> list[str]:
        """List partitions in ascending order, optionally filtered by date or partition name."""
        names = self._in_place(candidates)
        if intent := self._intent():
            names |= self._staged(intent.folder)._in_place(candidates)
        return sorted(names)

    def partitions_since(self, start_time: datetime) -> list[str]:
        """List the partitions on or after the date of ``start_time`` (UTC)."""
        return [name for name in self.partitions() if name >= str(start_time.date())]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the distinct partitions that the rows of ``df`` belong to."""
        return sorted(
            row[0] for row in df.select(self.layout.partition).distinct().collect()
        )

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        if self.layout.period_hours:
            return self.layout.partition.isin(list(partitions))
        partition_col = self.layout.partition_by
        dtype = dict(self.layout.fields)[partition_col]
        return F.col(partition_col).isin(
            [F.lit(value).cast(dtype) for value in partitions]
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, listing only ``partitions`` if given. A missing table reads as empty."""
        if not (intent := self._intent()):
            return self._scan(self._in_place(partitions))
        staging_table = self._staged(intent.folder)
        unchanged_df = self._scan(self._in_place(partitions) - set(intent.replaced))
        return unchanged_df.union(
            staging_table._scan(staging_table._in_place(partitions))
        )

    def read_ranges(self, ranges: Sequence[TimeRange]) -> DataFrame:
        """Read time ranges from a time-partitioned table. The result may include extra rows."""
        hours, names = self.layout.period_hours, set()
        for start, end in ranges:
            for hour in range(start // HOUR, end // HOUR + 1):
                day = date.fromordinal(
                    min(max(EPOCH.toordinal() + hour // 24, 1), _LAST_DAY)
                )
                names.add(
                    f"{day}/{PERIOD}={hour % 24 // hours * hours:02}"
                    if hours
                    else str(day)
                )
        return self.read(names).filter(in_ranges(self.layout.time, ranges))

    def high_water_mark(self) -> datetime | None:
        """Return a time-partitioned table's maximum timestamp, scanning newest partitions first."""
        return self._outermost(reversed(self.partitions()), F.max)

    def low_water_mark(self) -> datetime | None:
        """Return a time-partitioned table's minimum timestamp, scanning oldest partitions first."""
        return self._outermost(self.partitions(), F.min)

    def files_and_bytes(self, partition: str) -> tuple[int, int]:
        """Return the count and total size of a partition's published data files."""
        return filesystem.files_and_bytes(self.spark, self._folder(partition))

    def change(self, df: DataFrame, to_replace: Collection[str]) -> None:
        """Atomically truncate the partitions in ``to_replace`` and append ``df``."""
        self._change(df, to_replace, self.layout.rebalance)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.change(df, ())

    def overwrite(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        if partitions is None:
            self.change(df, self.partitions())
        else:
            self.change(df.filter(self.is_in(partitions)), partitions)

    def overwrite_since(self, df: DataFrame, start_time: datetime) -> None:
        """Overwrite the partitions on or after the date of ``start_time`` (UTC)."""
        recent_df = df.filter(F.col(self.layout.partition_by) >= start_time.date())
        self.change(recent_df, self.partitions_since(start_time))

    def clear(self, partitions: Collection[str] | None = None) -> None:
        """Truncate the whole table, or only the given partitions."""
        if existing := self.partitions(partitions):
            self.change(
                create_empty_dataframe(self.spark, self.layout.schema), existing
            )

    def merge(self, df: DataFrame, delete_if: Column | None = None) -> None:
        """Upsert ``df`` by key. Source rows that match ``delete_if`` delete their key instead.

        Only partitions in which an existing row changes are rewritten. As with SQL MERGE,
        duplicate source keys raise an error if the target table has data.
        """
        layout, key = self.layout, list(self.layout.key)
        is_upsert = F.lit(True) if delete_if is None else ~delete_if.eqNullSafe(True)
        if self._is_absent():
            self.append(df.filter(is_upsert))
            return
        df = checkpoint(df.select(*self._typed(), is_upsert.alias("_keep")))
        self.settle()
        target_df = self._read_near(df, by_time=layout.time in key)
        is_changed = ~F.when(F.col("_keep"), F.struct(*layout.columns)).eqNullSafe(
            F.col("_stored")
        )
        changes_df = checkpoint(
            df.withColumn("_offers", F.count("*").over(Window.partitionBy(*key)))
            .join(target_df.select(*key, F.struct("*").alias("_stored")), key, "left")
            .filter(
                F.when(F.col("_offers") == 1, is_changed).otherwise(
                    self._repeated_key()
                )
            )
        )
        match_counts = (
            changes_df.groupBy(layout.partition).agg(F.count("_stored")).collect()
        )
        if match_counts:
            to_replace = [name for name, match_count in match_counts if match_count]
            unchanged_df = self.read(to_replace).join(changes_df, key, "left_anti")
            merged_df = (
                changes_df.filter("_keep")
                .select(*layout.columns)
                .unionByName(unchanged_df)
            )
            self._change(merged_df, to_replace, rebalance=True)

    def merge_since(
        self, df: DataFrame, cutoff: datetime, high_water_mark: datetime
    ) -> None:
        """Upsert rows known to be no older than ``cutoff``, skipping change detection.

        If ``cutoff`` is past the table's high-water mark, no key can match and ``df`` is appended.
        """
        if cutoff > high_water_mark:
            self.append(df)
            return
        layout = self.layout
        partitions = self.partitions_since(cutoff)
        target = self.read(partitions)
        before_cutoff = F.col(layout.time) < F.lit(cutoff)
        source_count = F.col("_offers")
        should_keep = F.when(source_count == 0, True).when(
            source_count == 1, F.col("_offered")
        )
        merged = (
            df.select(*layout.columns, F.lit(True).alias("_offered"))
            .unionByName(target.filter(~before_cutoff), allowMissingColumns=True)
            .withColumn(
                "_offers", F.count("_offered").over(Window.partitionBy(*layout.key))
            )
            .filter(should_keep.otherwise(self._repeated_key()))
            .drop("_offered", "_offers")
        )
        self._change(
            merged.unionByName(target.filter(before_cutoff)), partitions, rebalance=True
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Append only the rows whose key is not in the table, making retries idempotent.

        A replayed row must have the same timestamp. ``df`` is evaluated twice.
        """
        if not self._is_absent():
            df = df.join(self._read_near(df), list(self.layout.key), "left_anti")
        self.append(df)

    def compact(
        self,
        partitions: Collection[str],
        file_bytes: int = FILE_BYTES,
        spare_files: int = 0,
    ) -> None:
        """Compact partitions that have too many files into files of up to about ``file_bytes``.

        A partition that fits in one file is compacted to one. Larger partitions may have up to
        twice the target file count, so that one compaction doesn't trigger another.
        """
        self.settle()
        target_counts = {}
        for name in self.partitions(partitions):
            num_files, total_bytes = self.files_and_bytes(name)
            min_files = max(math.ceil(total_bytes / file_bytes), 1)
            if num_files >= (2 + spare_files) * min_files:
                target_counts[name] = min_files
        scan_settings = {
            "spark.sql.files.maxPartitionBytes": str(4 * file_bytes),
            "spark.sql.files.minPartitionNum": "1",
        }
        for name, num_files in target_counts.items():
            order = (*self.layout.cluster_by, self.layout.time)
            with session_settings(self.spark, scan_settings):
                self._commit(
                    self.read([name]).repartitionByRange(num_files, *order),
                    [name],
                    False,
                )

    def settle(self) -> None:
        """Recover from a writer failure by publishing the pending commit, if any."""
        if intent := self._intent():
            self._put_in_place(
                intent, self._staged(intent.folder)._in_place() | {*intent.replaced}
            )
            self._note(None)

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.layout.partition_by}={partition}"

    def _is_absent(self) -> bool:
        return not filesystem.exists(self.spark, self.path)

    def _in_place(self, candidates: Collection[str] | None = None) -> set[str]:
        """Return the partitions whose directory exists."""
        if candidates is None:
            prefix = f"{self.layout.partition_by}="
            names = filesystem.list_children(self.spark, self.path)
            found = {
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            }
        else:
            found = {
                p for p in candidates if filesystem.exists(self.spark, self._folder(p))
            }
        for day in [
            name for name in found if self.layout.period_hours and "/" not in name
        ]:
            periods = filesystem.list_children(self.spark, self._folder(day))
            found.remove(day)
            found.update(
                f"{day}/{name}" for name in periods if name.startswith(f"{PERIOD}=")
            )
        return found

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        if not partitions:
            return create_empty_dataframe(self.spark, self.layout.schema)
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.path
        )
        df = reader.parquet(*map(self._folder, sorted(partitions)))
        return df.selectExpr(*self.layout.columns)

    def _read_near(self, df: DataFrame, by_time: bool = True) -> DataFrame:
        """Read the partitions that ``df`` touches, filtered to its time ranges if ``by_time``."""
        micros = F.unix_micros(self.layout.time)
        bounds = (
            df.groupBy(self.layout.partition)
            .agg(F.min(micros), F.max(micros))
            .collect()
        )
        target_df = self.read([name for name, *_ in bounds])
        ranges = [(start, end) for _, start, end in bounds if start is not None]
        return (
            target_df.filter(in_ranges(self.layout.time, ranges))
            if by_time
            else target_df
        )

    def _outermost(
        self, partitions: Iterable[str], agg_fn: Callable
    ) -> datetime | None:
        """Aggregate the time column of the first non-empty partition with ``agg_fn``."""
        for partition in partitions:
            micros = (
                self.read([partition])
                .agg(F.unix_micros(agg_fn(self.layout.time)))
                .first()[0]
            )
            if micros is not None:
                return from_micros(micros)
        return None

    def _typed(self) -> list[Column]:
        return [
            F.expr(f"{dtype}({name}) AS {name}") for name, dtype in self.layout.fields
        ]

    def _repeated_key(self) -> Column:
        return F.raise_error(
            f"rows merged into {self.layout.name} repeat a key {self.layout.key}"
        )

    def _intent(self) -> CommitIntent | None:
        intent_json = filesystem.read_line(self.spark, f"{self.path}/_intent")
        return CommitIntent(*json.loads(intent_json)) if intent_json else None

    def _note(self, intent: CommitIntent | None) -> None:
        intent_json = json.dumps(intent) if intent else ""
        filesystem.write_line(self.spark, f"{self.path}/_intent", intent_json)

    def _staged(self, staging_dir: str) -> Table:
        return Table(self.spark, f"{self.path}/{staging_dir}", self.layout)

    def _change(
        self, df: DataFrame, to_replace: Collection[str], rebalance: bool
    ) -> None:
        written_partitions = self._commit(df, to_replace, rebalance)
        if self.layout.spare_files is not None:
            self.compact(
                written_partitions - set(to_replace),
                spare_files=self.layout.spare_files,
            )

    def _commit(
        self, df: DataFrame, to_replace: Collection[str], rebalance: bool
    ) -> set[str]:
        """Stage, commit and publish a write. Return the partitions that received rows."""
        if self._intent():
            # Materialize the input first, since it may read files that recovery is about to move.
            df = checkpoint(df)
            self.settle()
        with filesystem.work_folder(self.spark, self.path) as work_dir:
            intent = CommitIntent(
                work_dir.rpartition("/")[2], sorted(self._in_place(to_replace))
            )
            staging_table = self._staged(intent.folder)
            staging_table._write(df, rebalance, "static")
            written_partitions = staging_table._in_place()
            if written_partitions or intent.replaced:
                self._note(intent)
                self._put_in_place(intent, written_partitions | {*intent.replaced})
                self._note(None)
        return written_partitions

    def _put_in_place(self, intent: CommitIntent, partitions: set[str]) -> None:
        """Publish a commit to the given partitions. Every step is idempotent."""
        staging_table = self._staged(intent.folder)
        for name in sorted(partitions - {*intent.replaced}):
            source = staging_table._folder(name)
            target = self._folder(name)
            if not filesystem.exists(self.spark, target):
                filesystem.move(self.spark, source, target)
                continue
            for file in filesystem.list_children(self.spark, source):
                filesystem.move(self.spark, f"{source}/{file}", f"{target}/{file}")

        to_replace = partitions & {*intent.replaced}
        if staged_partitions := staging_table._in_place(to_replace):
            self._write(staging_table._scan(staged_partitions), False, "dynamic")
        for name in to_replace - staged_partitions:
            empty_df = create_empty_dataframe(self.spark, self.layout.schema)
            self._write(empty_df, False, "static", self._folder(name))

    def _write(
        self, df: DataFrame, rebalance: bool, overwrite_mode: str, path: str = ""
    ) -> None:
        layout = self.layout
        distribution_cols = [*layout.levels, *layout.cluster_by]
        df = df.select(*self._typed())
        if layout.period_hours:
            df = df.withColumn(PERIOD, layout.period)
        if rebalance:
            df = df.hint("rebalance", *distribution_cols)
        options = {"partitionOverwriteMode": overwrite_mode, _MARK_SUCCESS: "false"}
        writer = df.sortWithinPartitions(*distribution_cols, layout.time).write.options(
            **options
        )
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            writer.mode("overwrite").partitionBy(*layout.levels).parquet(
                path or self.path
            )
