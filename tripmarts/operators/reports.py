"""Published analyses: whole-period shares, growth, peaks, anomalies, approximate profiles.

All but the last two read marts (months x boroughs x operators, zones x hours); the approximate
profiles read the fact with one shuffle of fixed-size sketches per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions import columns as C


def _everything() -> Window:
    """A window over all rows; used here only on marts bounded by operators, boroughs or years."""
    return Window.partitionBy()


def operator_totals(market: DataFrame) -> DataFrame:
    """Whole-period trips, share and weighted fare per operator, and its category's share."""
    per_op = market.groupBy("operator", "service_category").agg(
        F.sum("completed_trips").cast("bigint").alias("completed_trips"),
        F.sum(F.coalesce("observed_fare", F.lit(0.0))).alias("_fare"),
        F.sum(F.coalesce("fare_trip_count", F.lit(0))).alias("_n"))
    total = F.sum("completed_trips").over(_everything()).cast("double")
    category = F.sum("completed_trips").over(Window.partitionBy("service_category")).cast("double")
    return per_op.select(
        "operator", "service_category", "completed_trips",
        (F.col("completed_trips") / total).alias("trip_share"),
        C.ratio("_fare", "_n").alias("avg_observed_fare"),
        (category / total).alias("category_share"))


def borough_activity_share(market: DataFrame) -> DataFrame:
    """Whole-period share of trips per borough, text as stored, NULL borough as one row."""
    per = market.groupBy("borough").agg(F.sum("completed_trips").cast("bigint").alias("completed_trips"))
    return per.withColumn("trip_share", F.col("completed_trips") / F.sum("completed_trips").over(_everything()))


def annual_growth(concentration: DataFrame) -> DataFrame:
    """Trips per year, growth since the earliest year and over exactly the year before."""
    first = F.min_by("completed_trips", "pickup_year").over(_everything())
    year_before = Window.partitionBy().orderBy("pickup_year").rangeBetween(-1, -1)
    return (concentration.withColumn("_prior", F.max("completed_trips").over(year_before))
            .select("pickup_year", "completed_trips",
                    ((F.col("completed_trips") - first) / first.cast("double")).alias("growth_since_first_year"),
                    ((F.col("completed_trips") - F.col("_prior")) / F.col("_prior").cast("double")).alias("yoy_growth")))


def peak_activity_hour(hourly: DataFrame) -> DataFrame:
    """Busiest weekday-hour cell per zone; ties go to the earliest weekday, then hour."""
    order = Window.partitionBy("zone_id").orderBy(F.col("completed_trips").desc(), "day_of_week", "pickup_hour")
    return (hourly.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("zone_id", "day_of_week", "pickup_hour", "completed_trips",
                    "avg_completed_trips_per_observed_day"))


def volume_anomaly_check(fact: DataFrame, lookback: int = 3, threshold: float = 0.5) -> DataFrame:
    """Monthly trips per service against the mean of the preceding months (absent months as 0)."""
    monthly = fact.groupBy("service_type", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))
    idx = (F.year("pickup_month") * 12 + F.month("pickup_month"))
    monthly = monthly.withColumn("_m", idx)
    before = Window.partitionBy("service_type").orderBy("_m").rangeBetween(-lookback, -1)
    first_month = F.min("_m").over(_everything())
    baseline = F.when(F.col("_m") - F.lit(lookback) >= first_month,
                      F.coalesce(F.sum("trips").over(before), F.lit(0)) / F.lit(float(lookback)))
    out = monthly.withColumn("baseline", baseline).withColumn(
        "deviation", C.ratio(F.col("trips") - F.col("baseline"), "baseline"))
    return out.select("service_type", "pickup_month", "trips", "baseline", "deviation",
                      (F.col("deviation").isNotNull() & (F.abs("deviation") > F.lit(threshold))).alias("flagged"))


def approx_distinct_pickup_zones(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Trips and a HyperLogLog++ estimate of distinct pickup zones per month and operator."""
    return fact.groupBy("pickup_month", "operator").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("pickup_zone_id", relative_sd).cast("double").alias("approx_zones"))


def approx_fare_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of non-NULL fares per month and operator."""
    fares = fact.where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (fares.groupBy("pickup_month", "operator").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("pickup_month", "operator", "n", F.col("_q")[0].alias("fare_p50"),
                    F.col("_q")[1].alias("fare_p90")))


def trip_key_collisions(identified: DataFrame) -> DataFrame:
    """Trip ids carried by more than one raw row: exact repeats or re-landed copies of a file.

    Rows collapse per (trip id, source file) before the id-level count, so a file landed twice
    adds one row per id, not one per raw row.
    """
    per_file = identified.groupBy("trip_id", "service_type", "source_file").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_file.groupBy("trip_id", "service_type").agg(
        F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("source_paths"))
    return (per_id.where(F.col("raw_rows") > 1)
            .withColumn("kind", F.when(F.col("source_paths") == 1, "repeat").otherwise("relanded")))


def sunday_on_or_before(d) -> F.Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def zone_hour_baseline_forecast(fact: DataFrame, forecast_start: dt.date = dt.date(2025, 12, 7),
                                weeks: int = 4) -> DataFrame:
    """Next week's trips per zone and weekday-hour cell: the mean of the same cell over `weeks` weeks.

    Every zone with a history trip gets all 168 cells; the history is a bounded date range, so the
    filter on pickup_at reaches the scan.
    """
    if forecast_start.isoweekday() != 7:
        raise ValueError("forecast_start must be a Sunday")
    start = forecast_start - dt.timedelta(days=7 * weeks)
    history = fact.where((F.col("pickup_at") >= C.ntz_literal(dt.datetime.combine(start, dt.time())))
                         & (F.col("pickup_at") < C.ntz_literal(dt.datetime.combine(forecast_start, dt.time()))))
    counts = history.groupBy(F.col("pickup_zone_id").alias("zone_id"), F.col("pickup_day_of_week").alias("day_of_week"),
                             "pickup_hour").agg(F.count(F.lit(1)).alias("history_trips"))
    # At most 168 entries for each zone.
    by_zone = counts.groupBy("zone_id").agg(F.map_from_entries(F.collect_list(F.struct(
        (F.col("day_of_week") * 24 + F.col("pickup_hour")).cast("int"), "history_trips"))).alias("_trips"))
    cells = by_zone.select("zone_id", "_trips", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("_c"))
    return (cells.select("zone_id", (F.col("_c") / 24).cast("int").alias("day_of_week"),
                         (F.col("_c") % 24).cast("int").alias("pickup_hour"),
                         F.try_element_at("_trips", F.col("_c")).alias("history_trips"))
            .select("zone_id", "day_of_week", "pickup_hour",
                    F.date_add(C.date_literal(forecast_start), F.col("day_of_week")).alias("forecast_date"),
                    F.coalesce("history_trips", F.lit(0)).cast("bigint").alias("history_trips"),
                    (F.coalesce("history_trips", F.lit(0)) / F.lit(float(weeks))).alias("forecast_trips")))


def forecast_backtest(fact: DataFrame, first_origin: dt.date = dt.date(2023, 2, 5),
                      last_origin: dt.date = dt.date(2025, 12, 21), weeks: int = 4) -> DataFrame:
    """Rolling-origin error of the weekly zone-hour baseline, one row per Sunday origin.

    Trips collapse once to weekly cell counts; each weekly row then feeds the origin of its own
    week (as actuals) and the `weeks` origins after it (as history), so every origin is scored in
    one aggregation without re-reading the fact. Cells absent from both sides have error 0 and
    count only in the denominator: zones x 168.
    """
    if first_origin.isoweekday() != 7:
        raise ValueError("first_origin must be a Sunday")
    week = sunday_on_or_before(F.col("date_key"))
    weekly = fact.groupBy(F.col("pickup_zone_id").alias("zone_id"), week.alias("week"), "pickup_day_of_week",
                          "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    lag = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("lag")
    roles = weekly.select("*", lag).select(
        "zone_id", "pickup_day_of_week", "pickup_hour", F.date_add("week", F.col("lag") * 7).alias("origin"),
        F.when(F.col("lag") == 0, F.col("n")).otherwise(0).alias("actual"),
        F.when(F.col("lag") > 0, F.col("n")).otherwise(0).alias("history"))
    roles = roles.where((F.col("origin") >= C.date_literal(first_origin)) & (F.col("origin") <= C.date_literal(last_origin)))
    cells = roles.groupBy("origin", "zone_id", "pickup_day_of_week", "pickup_hour").agg(
        F.sum("actual").alias("actual"), F.sum("history").alias("history"))
    per_zone = cells.groupBy("origin", "zone_id").agg(
        F.sum("actual").alias("actual"), F.sum("history").alias("history"),
        F.sum(F.abs(F.col("actual") - F.col("history") / F.lit(float(weeks)))).alias("abs_error"))
    per_origin = per_zone.groupBy("origin").agg(
        (F.count(F.lit(1)) * 168).cast("bigint").alias("cells"),
        F.sum("actual").cast("bigint").alias("actual_trips"),
        (F.sum("history") / F.lit(float(weeks))).alias("forecast_trips"),
        F.sum("abs_error").alias("_err"))
    origins = fact.sparkSession.range(1).select(F.explode(F.sequence(
        C.date_literal(first_origin), C.date_literal(last_origin), F.expr("INTERVAL 7 DAYS"))).alias("origin"))
    return (origins.join(per_origin, "origin", "left")
            .select("origin", F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
                    F.coalesce("actual_trips", F.lit(0)).cast("bigint").alias("actual_trips"),
                    F.coalesce("forecast_trips", F.lit(0.0)).alias("forecast_trips"),
                    C.ratio("_err", "cells").alias("mae")))
