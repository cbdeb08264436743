"""Price arithmetic. A null or zero divisor returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 4


def round_half_up(value: Column) -> Column:
    """Round to the published precision (``DECIMALS``), with ties away from zero.

    Spark rounds a double via its decimal string, which is slow and only matters near a tie.
    Adding zero prevents a small negative value from rounding to negative zero.
    """
    scaled = value * 10**DECIMALS
    nearest = F.rint(scaled)
    is_far_from_tie = F.abs(scaled - nearest) < 0.49
    return F.when(is_far_from_tie, nearest / 10**DECIMALS + 0.0).otherwise(
        F.round(value, DECIMALS)
    )


def raw_percent_change(price: Column | str, base: Column | str) -> Column:
    """Return the unrounded percent change from ``base`` to ``price``."""
    return (F.try_divide(price, base) - 1) * 100


def percent_change(price: Column | str, base: Column | str) -> Column:
    """Return the percent change from ``base`` to ``price``, rounded to the published precision."""
    return round_half_up(raw_percent_change(price, base))


def label_price_position(
    price_col: str, base_col: str, above: str, below: str, equal: str
) -> Column:
    """Label the price as above, below or equal to the base. A null gets the ``equal`` label."""
    price, base = F.col(price_col), F.col(base_col)
    return F.when(price > base, above).when(price < base, below).otherwise(equal)


def has_valid_quote() -> Column:
    """Return whether a tick has a positive bid and an ask at or above the bid."""
    return F.expr("bid_price > 0 AND ask_price >= bid_price")


def spread_bps() -> Column:
    """Return the bid-ask spread in basis points of the mid price."""
    return F.expr(
        "try_divide(ask_price - bid_price, (ask_price + bid_price) / 2) * 10000"
    )
