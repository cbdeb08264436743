"""Replay captured rows through a job in their original format and arrival order.

Use this to test a job on recorded data or rebuild a lakehouse from an archive. A replay never
modifies rows. It splits the capture by arrival time and recreates its files or stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import format_hour_path
from tickloom.session import checkpoint, new_workspace
from tickloom.settings import BronzeSettings, Settings, StreamSettings
from tickloom.sources import filesystem
from tickloom.sources.captures import FINISHED_SUFFIX
from tickloom.sources.table import Layout, Table

# Default replay cutoffs. Both fall inside a candle so that processing spans run boundaries.
CUTS = (
    datetime(2026, 3, 3, 0, 10, tzinfo=UTC),
    datetime(2026, 3, 5, 12, 10, tzinfo=UTC),
)

RESTORED_FILES_SETTINGS = Settings(bronze=BronzeSettings(f"*{FINISHED_SUFFIX}"))
UNTIL_IDLE = StreamSettings(until_idle=True)


class Run(NamedTuple):
    """A replay run: its number, all rows received so far, and the rows new to this run."""

    number: int
    visible: DataFrame
    new: DataFrame


def iter_runs(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime] = CUTS
) -> Iterator[Run]:
    """Yield a run for rows with ``arrival_col`` before each cutoff, then one for all rows."""
    for run_number, (start, end) in enumerate(
        zip([None, *cutoffs], [*cutoffs, None]), start=1
    ):
        visible_df = df if end is None else df.filter(F.col(arrival_col) < F.lit(end))
        new_df = (
            visible_df
            if start is None
            else visible_df.filter(F.col(arrival_col) >= F.lit(start))
        )
        yield Run(run_number, visible_df, new_df)


class SnapshotHistory:
    """Collects a snapshot of a result after each run, before the next run modifies its files."""

    def __init__(self, counter_col: str = "run_no") -> None:
        self._counter = counter_col
        self._states: list[DataFrame] = []

    def record(self, snapshot: DataFrame) -> None:
        run_number = len(self._states) + 1
        self._states.append(
            checkpoint(snapshot.selectExpr(f"{run_number} AS {self._counter}", "*"))
        )

    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._states)


def create_temp_table(df: DataFrame, layout: Layout) -> Table:
    """Create a table from ``df`` in a new workspace."""
    table = Table(df.sparkSession, new_workspace(df.sparkSession), layout)
    table.append(df)
    return table


def stream_in_runs(
    df: DataFrame,
    arrival_col: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    cutoffs: Sequence[datetime],
) -> Iterator[Run]:
    """Feed each run's new rows to a streaming job that stops when idle, then yield the run."""
    spark = df.sparkSession
    source_dir = new_workspace(spark)
    for run in iter_runs(df, arrival_col, cutoffs):
        run.new.write.mode("append").parquet(source_dir)
        start_job(
            spark.readStream.schema(df.schema).parquet(source_dir)
        ).awaitTermination()
        yield run


def stream_through(
    df: DataFrame,
    arrival_col: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    cutoffs: Sequence[datetime] = CUTS[:1],
) -> None:
    """Feed ``df`` to a streaming job that stops when idle, restarting it after each cutoff."""
    list(stream_in_runs(df, arrival_col, start_job, cutoffs))


def restore_bronze_files(lines: DataFrame, folder: str) -> None:
    """Restore captured bronze lines as text files under ``YYYY/MM/DD/HH`` directories.

    Each hour's lines are compacted into a few files. The source file extension is preserved because
    it distinguishes completed uploads from incomplete ones.
    """
    spark = lines.sparkSession
    with filesystem.work_folder(spark, folder) as temp_dir:
        for temp_path, target_path in _write_lines(lines, temp_dir, folder).items():
            filesystem.move(spark, temp_path, target_path)


@contextmanager
def bronze_files_for_a_while(lines: DataFrame, folder: str) -> Iterator[None]:
    """Restore files like ``restore_bronze_files``, then delete them when the block completes."""
    spark = lines.sparkSession
    with filesystem.lent(spark, _write_lines(lines, new_workspace(spark), folder)):
        yield


def _write_lines(lines: DataFrame, temp_dir: str, folder: str) -> dict[str, str]:
    """Write part files under ``temp_dir`` and return a mapping of their paths to target paths."""
    spark = lines.sparkSession
    temp_dir = f"{temp_dir}/lines"
    hour = F.replace(format_hour_path("flushed_at"), F.lit("/"), F.lit("-"))
    partition_key = F.concat(hour, F.regexp_extract("file_path", r"\.\w{1,16}\z", 0))
    partitioned_df = lines.select(partition_key.alias("place"), "line").hint(
        "rebalance", "place"
    )
    partitioned_df.write.partitionBy("place").text(temp_dir)

    target_paths = {}
    for partition in filesystem.list_children(spark, temp_dir):
        hour, dot, extension = partition.removeprefix("place=").partition(".")
        for part_file in filesystem.list_children(spark, f"{temp_dir}/{partition}"):
            name = f"ticks-{part_file.partition('.')[0]}{dot}{extension}"
            target_paths[f"{temp_dir}/{partition}/{part_file}"] = (
                f"{folder}/{hour.replace('-', '/')}/{name}"
            )
    return target_paths
