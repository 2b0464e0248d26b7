"""Join helpers that broadcast only sides whose size is bounded by construction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts import config


def bounded_broadcast(df: DataFrame, row_bound: int, limit: int = config.BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when its proven row bound fits the limit.

    `row_bound` must come from how the side is built (a dimension limited to 265 zone ids, a
    calendar limited by the analysis window), never from the data itself. Beyond the limit the
    side is returned unmarked and the planner falls back to a shuffle join, with AQE free to
    re-plan it at run time.
    """
    return F.broadcast(df) if row_bound <= limit else df


def zone_bound() -> int:
    """Rows of any table keyed by a valid zone id."""
    return config.ZONE_ID_MAX - config.ZONE_ID_MIN + 1


def years_in_window(window: config.Window) -> int:
    return window.end.year - window.start.year + 1
