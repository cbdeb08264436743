"""Compact the small files produced by 30-second flushes into larger files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.session import checkpoint
from tickloom.settings import BronzeSettings
from tickloom.sources.bronze import read_partitioned


def compact(
    lines: DataFrame,
    target_dir: str,
    file_bytes: int = BronzeSettings.compacted_file_bytes,
) -> DataFrame:
    """Rewrite lines unchanged into files of about ``file_bytes``, partitioned by flush date.

    ``lines`` has the ``read_lines`` schema and must contain complete dates, because each date's
    partition is overwritten. Source files are retained. Returns statistics per date, with the
    output metrics computed by reading back the new files.
    """
    dated_lines = lines.withColumn("flush_date", utc_date("flushed_at"))
    input_stats = checkpoint(
        dated_lines.groupBy("flush_date").agg(
            F.count_distinct("file_path").alias("files_before"),
            F.sum(F.octet_length("line") + 1).alias("size"),
        )
    )

    # Assign each date its own range of tasks; each task writes one file.
    task_ranges, num_tasks = [], 0
    for row in input_stats.collect():
        num_files = min(row.files_before, math.ceil(row.size / file_bytes))
        task_ranges += [F.lit(row.flush_date), F.lit([num_tasks, num_files])]
        num_tasks += num_files
    if num_tasks:
        task_range = F.create_map(*task_ranges)[F.col("flush_date")]
        partition_id = task_range[0] + F.pmod(F.xxhash64(*lines.columns), task_range[1])
        dated_lines = dated_lines.repartitionById(num_tasks, partition_id.cast("int"))
    writer = dated_lines.select("line", "flush_date").write.partitionBy("flush_date")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
        target_dir
    )

    output_stats = (
        read_partitioned(lines.sparkSession, target_dir, {"flush_date": "date"})
        .groupBy("flush_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("line").alias("distinct_lines"),
            F.sum(F.octet_length("line")).alias("line_bytes"),
            F.count_distinct("file_path").alias("files_after"),
        )
    )
    return input_stats.drop("size").join(output_stats, "flush_date")
