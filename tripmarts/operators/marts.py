"""Analytical marts over the trip fact.

Each mart aggregates the fact with one shuffle of partial aggregates: map-side combine shrinks a
hot zone or operator to one row per task before anything crosses the network. Ratios are always
computed from summed parts, never averaged. Windows run only on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions import columns as C
from tripmarts.functions.joins import bounded_broadcast, zone_bound


def fare_measures(prefix: str = "") -> list:
    """Trips, fare sum, fare count and paid miles (sum of positive miles) as aggregate columns."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}completed_trips"),
        F.sum("fare_amount").alias(f"{prefix}observed_fare"),
        F.count("fare_amount").alias(f"{prefix}fare_trip_count"),
        F.sum(F.when(F.col("trip_miles") > 0, F.col("trip_miles"))).alias(f"{prefix}paid_miles"),
    ]


def fare_ratios(df: DataFrame) -> DataFrame:
    """avg_observed_fare and fare_per_paid_mile from the summed parts; the numerator keeps the
    fares of zero-mile trips."""
    return df.withColumns({
        "avg_observed_fare": C.ratio("observed_fare", "fare_trip_count"),
        "fare_per_paid_mile": C.ratio("observed_fare", "paid_miles"),
    })


def share_within(df: DataFrame, count_column: str, keys: list[str], name: str) -> DataFrame:
    """count / total count of the same keys, on already aggregated rows."""
    total = F.sum(count_column).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.col(count_column).cast("double") / total.cast("double"))


def trips_with_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact trips with their pickup zone's borough; trips in zones the dimension lacks drop out."""
    z = bounded_broadcast(zones.select(F.col("zone_id"), F.col("borough")), zone_bound())
    return (fact.join(z, fact["pickup_zone_id"] == z["zone_id"], "inner")
            .select("trip_id", "pickup_zone_id", "pickup_month", "operator", "borough"))


def market_overview(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fare measures and operator share by month, pickup borough, operator and category."""
    keys = ["pickup_month", "borough", "operator", "service_category"]
    z = bounded_broadcast(zones.select("zone_id", "borough"), zone_bound())
    agg = (fact.join(z, fact["pickup_zone_id"] == z["zone_id"], "inner")
           .groupBy(*keys).agg(*fare_measures()))
    agg = share_within(fare_ratios(agg), "completed_trips", ["pickup_month", "borough"],
                       "completed_trip_share")
    return agg.select(
        C.hash_key(C.month_text("pickup_month"), "borough", "operator").alias("market_grain_key"),
        *keys, "completed_trips", "observed_fare", "fare_trip_count", "paid_miles",
        "avg_observed_fare", "fare_per_paid_mile", "completed_trip_share")


def borough_month_share(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Each operator's share of trips within a month and pickup borough."""
    z = bounded_broadcast(zones.select("zone_id", "borough"), zone_bound())
    agg = (fact.join(z, fact["pickup_zone_id"] == z["zone_id"], "inner")
           .groupBy("pickup_month", "borough", "operator").agg(F.count(F.lit(1)).alias("completed_trips")))
    return share_within(agg, "completed_trips", ["pickup_month", "borough"], "completed_trip_share")


def fare_positioning(fact: DataFrame) -> DataFrame:
    """Fare measures and average total by month, operator and category over all fact trips."""
    keys = ["pickup_month", "operator", "service_category"]
    agg = fact.groupBy(*keys).agg(*fare_measures(), F.sum("total_amount").alias("_total_sum"),
                                  F.count("total_amount").alias("_total_n"))
    agg = fare_ratios(agg).withColumn("avg_observed_total", C.ratio("_total_sum", "_total_n"))
    return agg.select(
        C.hash_key(C.month_text("pickup_month"), "operator").alias("fare_grain_key"),
        *keys, "completed_trips", "observed_fare", "fare_trip_count", "paid_miles",
        "avg_observed_fare", "fare_per_paid_mile", "avg_observed_total")


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips, observed days and trips per observed day by pickup zone, weekday and hour.

    Two-level aggregation instead of a distinct count: trips first collapse to one row per
    zone-weekday-hour-date cell, then cells count as observed days.
    """
    cell = ["pickup_zone_id", "pickup_day_of_week", "pickup_hour"]
    per_day = fact.groupBy(*cell, "date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fs"), F.count("fare_amount").alias("fc"))
    agg = per_day.groupBy(*cell).agg(
        F.sum("n").alias("completed_trips"), F.count(F.lit(1)).alias("observed_days"),
        F.sum("fs").alias("fs"), F.sum("fc").alias("fc"))
    return agg.select(
        C.hash_key("pickup_zone_id", "pickup_day_of_week", "pickup_hour").alias("demand_grain_key"),
        F.col("pickup_zone_id").alias("zone_id"),
        F.col("pickup_day_of_week").alias("day_of_week"),
        "pickup_hour", "completed_trips", "observed_days",
        C.ratio("completed_trips", "observed_days").alias("avg_completed_trips_per_observed_day"),
        C.ratio("fs", "fc").alias("avg_observed_fare"))


def operator_year_share(fact: DataFrame) -> DataFrame:
    """Each operator's trips and share of all trips per year."""
    agg = fact.groupBy("pickup_year", "operator").agg(F.count(F.lit(1)).alias("completed_trips"))
    return share_within(agg, "completed_trips", ["pickup_year"], "share")


def market_concentration(fact: DataFrame) -> DataFrame:
    """Yearly Herfindahl-Hirschman index of operator trip shares, rounded half away from zero."""
    shares = operator_year_share(fact)
    return (shares.groupBy("pickup_year")
            .agg(F.round(F.sum(F.col("share") * F.col("share")) * F.lit(10000.0), 0).alias("completed_trip_hhi"),
                 F.sum("completed_trips").alias("completed_trips")))


def trip_summary(fact: DataFrame) -> DataFrame:
    """One-row headline: trips, operators, active pickup zones, average fare, pickup period.

    Distinct counts are taken over an operator-by-zone pre-aggregate, so the fact is shuffled
    once as partial aggregates and no distinct expansion of trip rows happens.
    """
    pre = fact.groupBy("operator", "pickup_zone_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fs"), F.count("fare_amount").alias("fc"),
        F.min("pickup_at").alias("lo"), F.max("pickup_at").alias("hi"))
    return pre.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("completed_trips"),
        F.count_distinct("operator").alias("observed_operators"),
        F.count_distinct("pickup_zone_id").alias("active_pickup_zones"),
        C.round2(C.ratio(F.sum("fs"), F.sum("fc"))).alias("avg_observed_fare"),
        F.min("lo").alias("period_start"),
        F.max("hi").alias("period_end"))


def grain_keys(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct keys of the hashed grains, with the '|'-joined text each key hashes.

    Services hash (service type, operator); market rows (month, borough, operator) over trips in
    known zones; fare rows (month, operator); demand cells (zone, weekday, hour). NULL parts are
    skipped, as in the marts.
    """
    z = bounded_broadcast(zones.select("zone_id", "borough"), zone_bound())
    cells = fact.select("service_type", "operator", "pickup_month", "pickup_zone_id", "pickup_day_of_week", "pickup_hour").distinct()
    month = C.month_text("pickup_month")
    parts = {
        "service": [F.col("service_type"), F.col("operator")],
        "fare": [month, F.col("operator")],
        "demand": [F.col("pickup_zone_id").cast("string"), F.col("pickup_day_of_week").cast("string"),
                   F.col("pickup_hour").cast("string")],
        "market": [month, F.col("borough"), F.col("operator")],
    }
    keys = F.array(*[F.struct(F.lit(g).alias("grain"), F.concat_ws("|", *cols).alias("key_text")) for g, cols in parts.items()])
    return (cells.join(z, F.col("pickup_zone_id") == F.col("zone_id"), "left").select("zone_id", F.inline(keys))
            .where((F.col("grain") != "market") | F.col("zone_id").isNotNull())
            .select("grain", "key_text").distinct().withColumn("grain_key", F.md5("key_text")))
