"""Star schema: the trip fact and the zone, service and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.functions import columns as C

FACT_COLUMNS = (
    "trip_id", "service_key", "date_key", "pickup_zone_id", "dropoff_zone_id", "service_type",
    "operator", "service_category", "pickup_at", "dropoff_at", "pickup_month", "pickup_year",
    "pickup_day_of_week", "pickup_hour", "trip_miles", "trip_minutes", "speed_mph", "fare_amount",
    "total_amount", "driver_pay", "fare_per_mile", "is_airport_trip",
)

MONTH_NAMES = "MMMM"
DAY_NAMES = "EEEE"


def fct_trips(conformed: DataFrame) -> DataFrame:
    """One row per conformed trip with service and date keys; no join, no filter."""
    return conformed.select(
        "trip_id",
        C.hash_key("service_type", "operator").alias("service_key"),
        F.col("pickup_date").alias("date_key"),
        *FACT_COLUMNS[3:],
    )


def dim_zone(raw_zones: DataFrame, airports=config.AIRPORT_ZONE_IDS) -> DataFrame:
    """Zone lookup typed, limited to ids 1..265, airports flagged by id; text kept as given."""
    zone_id = C.strict_cast("LocationID", "int", "LocationID")
    return (raw_zones
            .where(F.col("LocationID").between(config.ZONE_ID_MIN, config.ZONE_ID_MAX))
            .select(zone_id.alias("zone_id"),
                    F.col("Borough").cast("string").alias("borough"),
                    F.col("Zone").cast("string").alias("zone_name"),
                    F.col("service_zone").cast("string").alias("service_zone"),
                    zone_id.isin(list(airports)).alias("is_airport_zone")))


def dim_service(conformed: DataFrame) -> DataFrame:
    """Distinct observed (service type, operator, category) with a hashed key."""
    return (conformed.select("service_type", "operator", "service_category").distinct()
            .select(C.hash_key("service_type", "operator").alias("service_key"),
                    "service_type", "operator", "service_category"))


def calendar(dates: DataFrame, date_column: str = "date_key") -> DataFrame:
    """Calendar attributes of a column of dates; names are English whatever the locale."""
    d = F.col(date_column)
    return dates.select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, MONTH_NAMES).alias("month_name"),
        C.day_of_week_sunday0(d).alias("day_of_week"),
        F.date_format(d, DAY_NAMES).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_date(conformed: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last pickup date, inclusive.

    The range is one row from a global min/max (partial aggregation, no trip shuffle); the
    exploded sequence is bounded by the analysis window.
    """
    bounds = conformed.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    dates = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key"))
    return calendar(dates)
