"""Launch areas: few zones between which as many trips as possible stay."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AREA_ZONES = 10


def grown_areas(trips: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each step, the zone that every start's area takes in and the trips inside it from then on.

    `trips` counts them from zone (row) to zone (column). An area takes the zone that adds most trips,
    of equal ones the first; all areas grow side by side.
    """
    every = np.arange(len(trips))
    own, both = np.diag(trips), trips + trips.T
    added, covered = every, own
    outside = np.ones(trips.shape, bool)
    gains = np.tile(own, (len(trips), 1))
    for step in range(min(size, len(trips))):
        if step:
            added = np.where(outside, gains, -1).argmax(1)
            covered = covered + gains[every, added]
        outside[every, added] = False
        gains = gains + both[added]
        yield added, covered


def launch_area_growth(fact: DataFrame, size: int = AREA_ZONES) -> DataFrame:
    """An area grown from every zone, step by step, with the trips that start and end inside it.

    The trips collapse to one count for each pair of zones, and only those, at most 265 x 265 rows, are
    worked on together in one task.
    """
    if size < 1:
        raise ValueError("an area has at least one zone")
    flows = fact.groupBy("pickup_zone_id", "dropoff_zone_id").agg(F.count("*").alias("trips"))

    def grown(pairs: pd.DataFrame) -> pd.DataFrame:
        zones = np.union1d(pairs["pickup_zone_id"], pairs["dropoff_zone_id"])
        trips = np.zeros((len(zones), len(zones)), np.int64)
        trips[np.searchsorted(zones, pairs["pickup_zone_id"]), np.searchsorted(zones, pairs["dropoff_zone_id"])] = pairs["trips"]
        return pd.concat([pd.DataFrame({"start_zone_id": zones, "step": step, "zone_id": zones[added], "covered_trips": covered,
                                        "covered_share": covered / trips.sum()})
                          for step, (added, covered) in enumerate(grown_areas(trips, size), 1)])

    return flows.groupBy().applyInPandas(
        grown, "start_zone_id int, step int, zone_id int, covered_trips long, covered_share double")
