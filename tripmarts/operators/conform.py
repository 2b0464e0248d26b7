"""Conformed trips: both staged feeds as one relation with calendar fields, rates and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.functions import columns as C


def calendar_fields(trips: DataFrame, pickup: str = "pickup_at") -> DataFrame:
    """Adds pickup date, month start, year, weekday (Sunday 0) and hour of the zone-less pickup."""
    ts = F.col(pickup)
    return trips.withColumns({
        "pickup_date": ts.cast("date"),
        "pickup_month": F.trunc(ts.cast("date"), "month"),
        "pickup_year": F.year(ts),
        "pickup_day_of_week": C.day_of_week_sunday0(ts),
        "pickup_hour": F.hour(ts),
    })


def trip_rates(trips: DataFrame) -> DataFrame:
    """Adds speed_mph and fare_per_mile, NULL where the divisor is not positive."""
    return trips.withColumns({
        "speed_mph": F.when(F.col("trip_minutes") > 0,
                            F.col("trip_miles") / (F.col("trip_minutes") / F.lit(60.0))),
        "fare_per_mile": C.positive_ratio("fare_amount", "trip_miles"),
    })


def airport_trip_flag(trips: DataFrame, airports=config.AIRPORT_ZONE_IDS) -> DataFrame:
    """Adds is_airport_trip: either end of the trip lies in an airport zone."""
    return trips.withColumn("is_airport_trip", C.is_airport("pickup_zone_id", "dropoff_zone_id", airports))


def conformed_trips(*staged: DataFrame) -> DataFrame:
    """Bag union of staged feeds by column name, then calendar fields, rates and airport flag."""
    union = staged[0]
    for other in staged[1:]:
        union = union.unionByName(other)
    return airport_trip_flag(trip_rates(calendar_fields(union)))
