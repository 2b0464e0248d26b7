"""Trip cells: one aggregate of the trips from which every mart of a build is derived.

A cell is one pickup date, hour, zone, service and operator. Its measures are additive (trip
counts, fare and total sums with their non-NULL counts, paid miles, airport trips, NULL counters
for the row checks) plus the first and last pickup time, so every mart, dimension and row-level
check of the build re-aggregates cells instead of re-reading trips. The cells are at most
days x 24 x 265 x operators rows, whatever the number of trips: a build scans and shuffles the
trips once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.functions import columns as C
from tripmarts.functions.joins import bounded_broadcast, zone_bound
from tripmarts.operators import quality, scoring, star
from tripmarts.operators.marts import fare_ratios, share_within

CELL_KEYS = ("pickup_date", "pickup_hour", "pickup_zone_id", "service_type", "operator", "service_category")


def trip_cells(conformed: DataFrame, with_trip_keys: bool = False) -> DataFrame:
    """Additive measures of the conformed trips per cell; trip-id NULLs only when asked for."""
    measures = [
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"),
        F.sum(F.when(F.col("trip_miles") > 0, F.col("trip_miles"))).alias("paid_miles"),
        F.sum("total_amount").alias("total_sum"),
        F.count("total_amount").alias("total_n"),
        F.count_if(F.col("is_airport_trip")).alias("airport_trips"),
        F.min("pickup_at").alias("first_pickup"),
        F.max("pickup_at").alias("last_pickup"),
        F.count_if(F.col("trip_minutes").isNull()).alias("null_trip_minutes"),
        F.count_if(F.col("total_amount").isNull()).alias("null_total_amount"),
    ]
    if with_trip_keys:
        measures.append(F.count_if(F.col("trip_id").isNull()).alias("null_trip_id"))
    return conformed.groupBy(*CELL_KEYS).agg(*measures)


def add_cells(cells: DataFrame, more: DataFrame) -> DataFrame:
    """The cells of two sets of trips that have no trip in common."""
    ends = {"first_pickup": F.min, "last_pickup": F.max}
    return cells.unionByName(more).groupBy(*CELL_KEYS).agg(
        *[ends.get(c, F.sum)(c).alias(c) for c in cells.columns if c not in CELL_KEYS])


def _with_calendar(cells: DataFrame) -> DataFrame:
    d = F.col("pickup_date")
    return cells.withColumns({"pickup_month": F.trunc(d, "month"), "pickup_year": F.year(d),
                              "pickup_day_of_week": C.day_of_week_sunday0(d)})


def _fare_measures() -> list:
    return [F.sum("trips").cast("bigint").alias("completed_trips"), F.sum("fare_sum").alias("observed_fare"),
            F.sum("fare_n").cast("bigint").alias("fare_trip_count"), F.sum("paid_miles").alias("paid_miles")]


def market_overview(cells: DataFrame, zones: DataFrame) -> DataFrame:
    keys = ["pickup_month", "borough", "operator", "service_category"]
    z = bounded_broadcast(zones.select("zone_id", "borough"), zone_bound())
    agg = (_with_calendar(cells).join(z, F.col("pickup_zone_id") == F.col("zone_id"), "inner")
           .groupBy(*keys).agg(*_fare_measures()))
    agg = share_within(fare_ratios(agg), "completed_trips", ["pickup_month", "borough"], "completed_trip_share")
    return agg.select(
        C.hash_key(C.month_text("pickup_month"), "borough", "operator").alias("market_grain_key"),
        *keys, "completed_trips", "observed_fare", "fare_trip_count", "paid_miles",
        "avg_observed_fare", "fare_per_paid_mile", "completed_trip_share")


def fare_positioning(cells: DataFrame) -> DataFrame:
    keys = ["pickup_month", "operator", "service_category"]
    agg = _with_calendar(cells).groupBy(*keys).agg(*_fare_measures(), F.sum("total_sum").alias("_ts"),
                                                   F.sum("total_n").alias("_tn"))
    agg = fare_ratios(agg).withColumn("avg_observed_total", C.ratio("_ts", "_tn"))
    return agg.select(
        C.hash_key(C.month_text("pickup_month"), "operator").alias("fare_grain_key"),
        *keys, "completed_trips", "observed_fare", "fare_trip_count", "paid_miles",
        "avg_observed_fare", "fare_per_paid_mile", "avg_observed_total")


def hourly_demand(cells: DataFrame) -> DataFrame:
    cell = ["pickup_zone_id", "pickup_day_of_week", "pickup_hour"]
    per_day = _with_calendar(cells).groupBy(*cell, "pickup_date").agg(
        F.sum("trips").alias("n"), F.sum("fare_sum").alias("fs"), F.sum("fare_n").alias("fc"))
    agg = per_day.groupBy(*cell).agg(F.sum("n").cast("bigint").alias("completed_trips"),
                                     F.count(F.lit(1)).alias("observed_days"),
                                     F.sum("fs").alias("fs"), F.sum("fc").alias("fc"))
    return agg.select(
        C.hash_key("pickup_zone_id", "pickup_day_of_week", "pickup_hour").alias("demand_grain_key"),
        F.col("pickup_zone_id").alias("zone_id"), F.col("pickup_day_of_week").alias("day_of_week"),
        "pickup_hour", "completed_trips", "observed_days",
        C.ratio("completed_trips", "observed_days").alias("avg_completed_trips_per_observed_day"),
        C.ratio("fs", "fc").alias("avg_observed_fare"))


def market_concentration(cells: DataFrame) -> DataFrame:
    per_op = _with_calendar(cells).groupBy("pickup_year", "operator").agg(
        F.sum("trips").cast("bigint").alias("completed_trips"))
    shares = share_within(per_op, "completed_trips", ["pickup_year"], "share")
    return (shares.groupBy("pickup_year")
            .agg(F.round(F.sum(F.col("share") * F.col("share")) * F.lit(10000.0), 0).alias("completed_trip_hhi"),
                 F.sum("completed_trips").cast("bigint").alias("completed_trips")))


def zone_yearly_metrics(cells: DataFrame) -> DataFrame:
    return (_with_calendar(cells).groupBy(F.col("pickup_zone_id").alias("zone_id"), "pickup_year")
            .agg(F.sum("trips").cast("bigint").alias("completed_trips"), F.sum("fare_sum").alias("observed_fare"),
                 F.sum("fare_n").cast("bigint").alias("fare_trip_count"),
                 F.sum("airport_trips").cast("bigint").alias("airport_trips")))


def zone_opportunity(cells: DataFrame, zones: DataFrame) -> DataFrame:
    return scoring.zone_opportunity(zone_yearly_metrics(cells), zones)


def dim_service(cells: DataFrame) -> DataFrame:
    return (cells.select("service_type", "operator", "service_category").distinct()
            .select(C.hash_key("service_type", "operator").alias("service_key"),
                    "service_type", "operator", "service_category"))


def dim_date(cells: DataFrame) -> DataFrame:
    bounds = cells.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    dates = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key"))
    return star.calendar(dates)


def dimensions_and_marts(cells: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Every table of a build that follows from its cells, by name."""
    return {
        "dim_service": dim_service(cells),
        "dim_date": dim_date(cells),
        "market_overview": market_overview(cells, zones),
        "fare_positioning": fare_positioning(cells),
        "hourly_demand": hourly_demand(cells),
        "market_concentration": market_concentration(cells),
        "zone_opportunity": zone_opportunity(cells, zones),
    }


def trip_summary(cells: DataFrame) -> DataFrame:
    return cells.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("completed_trips"),
        F.count_distinct("operator").alias("observed_operators"),
        F.count_distinct("pickup_zone_id").alias("active_pickup_zones"),
        C.round2(C.ratio(F.sum("fare_sum"), F.sum("fare_n"))).alias("avg_observed_fare"),
        F.min("first_pickup").alias("period_start"),
        F.max("last_pickup").alias("period_end"))


def cell_checks(cells: DataFrame, dim_service: DataFrame, dim_zone: DataFrame, dim_date: DataFrame,
                with_trip_keys: bool = False) -> DataFrame:
    """The trip-grain row checks of the build, answered from the cells in one aggregation.

    Not-null counts of staged columns, values outside their accepted lists and orphan
    references of the fact are all sums of trips over the cells that break the rule.
    Output rows: table_name, check_type, column_name, tag, violations.
    """
    svc = bounded_broadcast(dim_service.select(F.col("service_key").alias("_svc")).distinct(),
                            quality.PARENT_ROW_BOUNDS["dim_service"])
    zone = bounded_broadcast(dim_zone.select(F.col("zone_id").alias("_zone")).distinct(), zone_bound())
    day = bounded_broadcast(dim_date.select(F.col("date_key").alias("_day")).distinct(),
                            quality.PARENT_ROW_BOUNDS["dim_date"])
    keyed = cells.withColumn("_key", C.hash_key("service_type", "operator"))
    j = (keyed.join(svc, F.col("_key") == F.col("_svc"), "left")
         .join(zone, F.col("pickup_zone_id") == F.col("_zone"), "left")
         .join(day, F.col("pickup_date") == F.col("_day"), "left"))
    taxi = F.col("service_type") == "yellow"
    app = F.col("service_type") == "fhvhv"

    def total(cond, measure="trips"):
        return F.coalesce(F.sum(F.when(cond, F.col(measure))), F.lit(0)).cast("bigint")

    def outside(column, accepted):
        c = F.col(column)
        return c.isNotNull() & ~c.isin(list(accepted))

    checks = [
        ("stage_taxi_trips", "not_null", "pickup_zone_id", None, total(taxi & F.col("pickup_zone_id").isNull())),
        ("stage_taxi_trips", "not_null", "trip_minutes", None, total(taxi, "null_trip_minutes")),
        ("stage_app_trips", "not_null", "pickup_zone_id", None, total(app & F.col("pickup_zone_id").isNull())),
        ("stage_app_trips", "not_null", "total_amount", None, total(app, "null_total_amount")),
    ]
    if with_trip_keys:
        checks += [
            ("stage_taxi_trips", "not_null", "trip_id", quality.SAMPLE_ONLY, total(taxi, "null_trip_id")),
            ("stage_app_trips", "not_null", "trip_id", quality.SAMPLE_ONLY, total(app, "null_trip_id")),
            ("conformed_trips", "not_null", "trip_id", quality.SAMPLE_ONLY, total(F.lit(True), "null_trip_id")),
            ("fct_trips", "not_null", "trip_id", quality.SAMPLE_ONLY, total(F.lit(True), "null_trip_id")),
        ]
    for _, table, column, accepted in quality.ACCEPTED_VALUES:
        if table in quality.TRIP_KEY_TABLES:
            scope = taxi if table == "stage_taxi_trips" else app if table == "stage_app_trips" else F.lit(True)
            checks.append((table, "accepted_values", column, None, total(scope & outside(column, accepted))))
    checks += [
        ("fct_trips", "relationships", "service_key", None, total(F.col("_svc").isNull())),
        ("fct_trips", "relationships", "pickup_zone_id", None,
         total(F.col("pickup_zone_id").isNotNull() & F.col("_zone").isNull())),
        ("fct_trips", "relationships", "date_key", None, total(F.col("pickup_date").isNotNull() & F.col("_day").isNull())),
    ]
    counted = j.agg(*[expr.alias(f"c{i}") for i, (*_, expr) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(k).alias("check_type"), F.lit(c).alias("column_name"),
                              F.lit(tag).cast("string").alias("tag"), F.col(f"c{i}").alias("violations"))
                     for i, (t, k, c, tag, _) in enumerate(checks)])
    return counted.select(F.inline(rows))


def unaccepted_trip_values(cells: DataFrame) -> DataFrame:
    """Trip-grain values outside their accepted lists with their trip counts (check_name, value, rows)."""
    frames = []
    for name, table, column, accepted in quality.ACCEPTED_VALUES:
        if table not in quality.TRIP_KEY_TABLES:
            continue
        scope = (F.col("service_type") == "yellow" if table == "stage_taxi_trips"
                 else F.col("service_type") == "fhvhv" if table == "stage_app_trips" else F.lit(True))
        c = F.col(column)
        frames.append(cells.where(scope & c.isNotNull() & ~c.isin(list(accepted))).groupBy(column)
                      .agg(F.sum("trips").cast("bigint").alias("rows"))
                      .select(F.lit(name).alias("check_name"), F.col(column).cast("string").alias("value"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fact_orphans(cells: DataFrame, dim_service: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orphan references of the fact, counted from cells: trips and distinct values per reference."""
    svc = bounded_broadcast(dim_service.select(F.col("service_key").alias("_svc")).distinct(),
                            quality.PARENT_ROW_BOUNDS["dim_service"])
    zone = bounded_broadcast(dim_zone.select(F.col("zone_id").alias("_zone")).distinct(), zone_bound())
    day = bounded_broadcast(dim_date.select(F.col("date_key").alias("_day")).distinct(),
                            quality.PARENT_ROW_BOUNDS["dim_date"])
    keyed = cells.withColumn("_key", C.hash_key("service_type", "operator"))
    j = (keyed.join(svc, F.col("_key") == F.col("_svc"), "left")
         .join(zone, F.col("pickup_zone_id") == F.col("_zone"), "left")
         .join(day, F.col("pickup_date") == F.col("_day"), "left"))
    refs = (("service_key", "dim_service", F.col("_key"), F.col("_svc")),
            ("pickup_zone_id", "dim_zone", F.col("pickup_zone_id"), F.col("_zone")),
            ("date_key", "dim_date", F.col("pickup_date"), F.col("_day")))
    aggs = []
    for i, (_, _, value, key) in enumerate(refs):
        orphan = value.isNotNull() & key.isNull()
        aggs += [F.coalesce(F.sum(F.when(orphan, F.col("trips"))), F.lit(0)).cast("bigint").alias(f"r{i}"),
                 F.count_distinct(F.when(orphan, value)).alias(f"v{i}")]
    counted = j.agg(*aggs)
    rows = F.array(*[F.struct(F.lit("fct_trips").alias("child_table"), F.lit(col).alias("child_column"),
                              F.lit(parent).alias("parent_table"), F.col(f"r{i}").alias("violating_rows"),
                              F.col(f"v{i}").cast("bigint").alias("orphan_values"))
                     for i, (col, parent, _, _) in enumerate(refs)])
    return counted.select(F.inline(rows))
