"""Joins that broadcast a side only after its size has been checked."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which the right side of a join is broadcast.
BROADCAST_ROWS = 1_000_000


def join_checked(
    left: DataFrame,
    right: DataFrame,
    condition: Callable[[DataFrame, DataFrame], Column],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join, broadcasting `right` when it has at most `max_rows` rows.

    The count is an action on the (already reduced) right side. Beyond the
    bound the join is left to a shuffle, where adaptive execution splits skewed
    partitions.
    """
    small = right.count() <= max_rows
    side = F.broadcast(right) if small else right
    return left.join(side, condition(left, side), how)
