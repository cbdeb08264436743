"""Join strategy selection for the lookup side of a skewed join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import checkpoint

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def lookup_table(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Checkpoint ``rows``, estimate their size, and add a broadcast hint if they are small enough.

    Spark can't tell at planning time that an aggregate is small, and would shuffle the large side
    first. Above ``max_bytes``, a sort-merge join is used so that AQE can split skewed partitions.
    """
    rows = checkpoint(rows)
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(rows) if size_bytes <= max_bytes else rows.hint("merge")
