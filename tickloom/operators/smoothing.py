"""Exponential moving averages as window expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# To prevent overflow, a block of rows ends before its weights differ by this factor.
_BLOCK_DECAY = 1e-100
# Weights of rows more than this many blocks back underflow a double.
_BLOCKS_BACK = 4


def with_ema(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    *,
    span: int,
    name: str,
) -> DataFrame:
    """Add the exponential moving average of ``value_col``, seeded with the key's first value.

    The smoothing factor is ``2 / (span + 1)``. The recurrence is unrolled into a running sum of
    values scaled by powers of the decay, which restarts for each block of rows to stay within the
    range of a double. Each key is sorted in a single task, so this is intended for fixed-interval
    series such as candles.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = math.floor(math.log(_BLOCK_DECAY, decay))

    step = F.col("_step")
    offset = step % block_size
    contribution = F.col(value_col) * F.when(step == 0, 1.0).otherwise(alpha)
    block_window = Window.partitionBy(*keys, "_block").orderBy("_step")
    key_window = Window.partitionBy(*keys).orderBy("_block")

    block_total = F.max(F.when(offset == block_size - 1, F.col("_own_block")))
    ema = F.col("_own_block")
    for lag in range(1, _BLOCKS_BACK + 1):
        lagged_total = F.coalesce(
            block_total.over(key_window.rangeBetween(-lag, -lag)), F.lit(0.0)
        )
        ema += lagged_total * F.pow(decay, offset + 1 + (lag - 1) * block_size)

    scale = F.pow(decay, offset)
    return (
        df.withColumn(
            "_step",
            F.row_number().over(Window.partitionBy(*keys).orderBy(order_col)) - 1,
        )
        .withColumn("_block", F.floor(step / block_size))
        .withColumn(
            "_own_block", F.sum(contribution / scale).over(block_window) * scale
        )
        .select(*df.columns, ema.alias(name))
    )
