"""Pickup zones grouped by when in the week they are busy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.operators.slices import CELLS

SEGMENTS = 5

SETTLED = 1e-10
"""Distance by which another centre must be closer before a zone moves to it."""


def settled_groups(profiles: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Group of each profile and its distance to the group's mean, once no profile wants to move.

    Starts from profiles far from each other. A group that loses all its members takes the profile
    farthest from its own mean. Both steps lower the summed squared distances, so it ends.
    """
    k = min(k, len(np.unique(profiles, axis=0)))
    starts = [int(np.argmax(((profiles - profiles.mean(0)) ** 2).sum(1)))]
    while len(starts) < k:
        starts.append(int(np.argmax(np.min([((profiles - profiles[s]) ** 2).sum(1) for s in starts], axis=0))))
    group = np.argmin([((profiles - profiles[s]) ** 2).sum(1) for s in starts], axis=0)
    every = np.arange(len(profiles))
    while True:
        centres = np.array([profiles[group == g].mean(0) for g in range(k)])
        distances = np.sqrt(((profiles[:, None] - centres) ** 2).sum(2))
        nearest = distances.argmin(1)
        moves = distances[every, nearest] < distances[every, group] - SETTLED
        if not moves.any():
            return group, distances[every, group]
        group = np.where(moves, nearest, group)
        for empty in sorted(set(range(k)) - set(group)):
            shared = np.bincount(group, minlength=k)[group] > 1
            group[np.argmax(np.where(shared, distances[every, group], -1))] = empty


def zone_demand_segments(fact: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Segment of each pickup zone by the shares of its trips in the 168 hours of the week.

    Segments are numbered from the one with most trips; there are fewer than `k` if fewer profiles
    differ. The trips collapse to 168 counts for each zone, and only those, at most one row for each
    of the 265 zones, are clustered together in one task.
    """
    if k < 1:
        raise ValueError("at least one segment is needed")
    hour = (F.col("pickup_day_of_week") * 24 + F.col("pickup_hour")).cast("int")
    cells = fact.groupBy(F.col("pickup_zone_id").alias("zone_id"), hour.alias("hour")).agg(F.count("*").alias("trips"))
    weeks = cells.groupBy("zone_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "trips"))).alias("trips"))
    week = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda h: F.coalesce(F.try_element_at("trips", h), F.lit(0)))

    def clustered(zones: pd.DataFrame) -> pd.DataFrame:
        zones = zones.sort_values("zone_id", ignore_index=True)
        trips = np.stack(zones["week"].to_list())
        total = trips.sum(1)
        group, distance = settled_groups(trips / total[:, None], k)
        by_trips = sorted(set(group), key=lambda g: (-total[group == g].sum(), zones["zone_id"][group == g].min()))
        return pd.DataFrame({"zone_id": zones["zone_id"], "segment": [by_trips.index(g) + 1 for g in group],
                             "completed_trips": total, "distance": distance})

    return (weeks.select("zone_id", week.alias("week")).groupBy()
            .applyInPandas(clustered, "zone_id int, segment int, completed_trips long, distance double"))
