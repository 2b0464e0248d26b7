"""Filtered dashboard views over the stored marts.

A view is answered from marts, never from the trip fact: a slice of the market mart, its
month-by-operator rollup, the zone ranking and the weekday-hour heat grid. Every input here is
bounded by months, operators, zones or the 168 weekday-hour cells, so the unpartitioned windows
below sort at most a few thousand rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.functions import columns as C
from tripmarts.functions.joins import bounded_broadcast, zone_bound
from tripmarts.operators.scoring import COMPONENT_COLUMNS

CELLS = 7 * 24


@dataclass(frozen=True)
class SliceFilter:
    """Optional dashboard filters; None means all values."""

    year: int | None = None
    borough: str | None = None
    service_category: str | None = None


def market_slice(market: DataFrame, f: SliceFilter = SliceFilter()) -> DataFrame:
    """Market rows matching every filter given (exact text; a NULL borough only matches no filter)."""
    out = market
    if f.year is not None:
        out = out.where(F.year("pickup_month") == F.lit(int(f.year)))
    if f.borough is not None:
        out = out.where(F.col("borough") == F.lit(f.borough))
    if f.service_category is not None:
        out = out.where(F.col("service_category") == F.lit(f.service_category))
    return out


def zone_slice(zones: DataFrame, f: SliceFilter = SliceFilter()) -> DataFrame:
    """Zone rows within the borough filter; year and service filters do not apply to zones."""
    return zones if f.borough is None else zones.where(F.col("borough") == F.lit(f.borough))


def market_rollup(sliced: DataFrame) -> DataFrame:
    """Month-by-operator sums of a slice; the average fare is recomputed from the sums."""
    agg = sliced.groupBy("pickup_month", "operator").agg(
        F.sum("completed_trips").cast("bigint").alias("completed_trips"),
        F.sum(F.coalesce("observed_fare", F.lit(0.0))).alias("observed_fare"),
        F.sum(F.coalesce("fare_trip_count", F.lit(0))).cast("bigint").alias("fare_trip_count"))
    return agg.withColumn("avg_observed_fare", C.ratio("observed_fare", "fare_trip_count"))


def slice_kpis(market: DataFrame, zones: DataFrame, f: SliceFilter = SliceFilter()) -> DataFrame:
    """One row of headline figures for a filter state."""
    rollup = market_rollup(market_slice(market, f))
    figures = rollup.agg(
        F.coalesce(F.sum("completed_trips"), F.lit(0)).cast("bigint").alias("completed_trips"),
        C.ratio(F.sum("observed_fare"), F.sum("fare_trip_count")).alias("avg_observed_fare"),
        F.count_distinct("operator").alias("operators"),
        F.min("pickup_month").alias("first_month"),
        F.max("pickup_month").alias("last_month"),
        F.lit(None).cast("bigint").alias("ranked_zones"))
    ranked = zone_slice(zones, f).agg(F.count(F.lit(1)).alias("ranked_zones")).select(
        F.lit(None).cast("bigint").alias("completed_trips"), F.lit(None).cast("double").alias("avg_observed_fare"),
        F.lit(None).cast("bigint").alias("operators"), F.lit(None).cast("date").alias("first_month"),
        F.lit(None).cast("date").alias("last_month"), "ranked_zones")
    # Two one-row parts with complementary columns; marked so NULL values are not mixed up.
    both = (figures.withColumn("_part", F.lit(1)).unionByName(ranked.withColumn("_part", F.lit(2))))
    return both.agg(
        F.max_by("completed_trips", F.col("_part") == 1).alias("completed_trips"),
        F.max_by("ranked_zones", F.col("_part") == 2).alias("ranked_zones"),
        F.max_by("avg_observed_fare", F.col("_part") == 1).alias("avg_observed_fare"),
        F.max_by("operators", F.col("_part") == 1).alias("operators"),
        F.max_by("first_month", F.col("_part") == 1).alias("first_month"),
        F.max_by("last_month", F.col("_part") == 1).alias("last_month"))


def filter_domains(market: DataFrame, zones: DataFrame) -> DataFrame:
    """Values each filter offers, with their 1-based position in code-point order."""
    years = market.select(F.lit("year").alias("dimension"),
                          F.lpad(F.year("pickup_month").cast("string"), 4, "0").alias("value"))
    services = market.select(F.lit("service").alias("dimension"), F.col("service_category").alias("value"))
    boroughs = zones.select(F.lit("borough").alias("dimension"), F.col("borough").alias("value"))
    values = years.unionByName(services).unionByName(boroughs).where(F.col("value").isNotNull()).distinct()
    return values.withColumn("position", F.row_number().over(
        Window.partitionBy("dimension").orderBy("value")).cast("int"))


def dashboard_states(market: DataFrame, zones: DataFrame) -> DataFrame:
    """The headline figures and the best zone of every filter state, those without trips included.

    A state has one year, borough and service category, or NULL for all. The figures of all states come
    from one pass over the market mart with grouping sets, which keep a NULL borough apart from all
    boroughs.
    """
    dimensions = ("year", "borough", "service_category")
    offered = filter_domains(market, zones).agg(*[
        F.array_append(F.collect_list(F.when(F.col("dimension") == d, F.col("value"))), F.lit(None)).alias(c)
        for d, c in (("year", "year"), ("borough", "borough"), ("service", "service_category"))])
    states = (offered.withColumn("year", F.explode("year")).withColumn("borough", F.explode("borough"))
              .withColumn("service_category", F.explode("service_category")).withColumn("year", F.col("year").cast("int")))
    figures = market.withColumn("year", F.year("pickup_month")).cube(*dimensions).agg(
        F.grouping_id().alias("all_of"), F.sum("completed_trips").alias("completed_trips"),
        C.ratio(F.sum("observed_fare"), F.sum("fare_trip_count")).alias("avg_observed_fare"),
        F.count_distinct("operator").alias("operators"), F.min("pickup_month").alias("first_month"), F.max("pickup_month").alias("last_month"))
    best = F.min(F.struct(F.col("opportunity_score").isNull(), -F.col("opportunity_score"), F.col("zone_name").isNull(), "zone_name", "zone_id"))
    ranked = zones.cube("borough").agg(F.grouping_id().alias("all_boroughs"), F.count("*").alias("ranked_zones"), best["zone_id"].alias("best_zone_id"))

    all_of = sum(F.col(f"s.{c}").isNull().cast("int") * bit for c, bit in zip(dimensions, (4, 2, 1)))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in dimensions]
    joined = states.alias("s").join(figures.alias("f"), [all_of == F.col("f.all_of"), *same], "left").join(
        ranked.alias("z"), [F.col("s.borough").isNull().cast("int") == F.col("z.all_boroughs"), F.col("s.borough").eqNullSafe(F.col("z.borough"))], "left")
    return joined.select(*[f"s.{c}" for c in dimensions], F.coalesce("completed_trips", F.lit(0)).alias("completed_trips"),
                         F.coalesce("ranked_zones", F.lit(0)).alias("ranked_zones"), "avg_observed_fare",
                         F.coalesce("operators", F.lit(0)).alias("operators"), "first_month", "last_month", "best_zone_id")


def operator_month_series(rollup: DataFrame) -> DataFrame:
    """Dense month-by-operator grid of trips (0 when absent) and average fare (NULL when absent or 0).

    The observed operators travel to every observed month through a window over the distinct
    months and operators of the rollup, at most a few dozen rows.
    """
    keys = (rollup.select(F.col("pickup_month"), F.lit(None).cast("string").alias("operator"))
            .unionByName(rollup.select(F.lit(None).cast("date").alias("pickup_month"), "operator"))
            .distinct())
    everyone = keys.withColumn("_ops", F.collect_set("operator").over(Window.partitionBy()))
    grid = (everyone.where(F.col("pickup_month").isNotNull())
            .select("pickup_month", F.explode("_ops").alias("operator")))
    values = rollup.select("pickup_month", "operator", "completed_trips", "avg_observed_fare")
    return (grid.join(values, ["pickup_month", "operator"], "left")
            .select("pickup_month", "operator",
                    F.coalesce("completed_trips", F.lit(0)).cast("bigint").alias("completed_trips"),
                    F.when(F.col("avg_observed_fare") != 0, F.col("avg_observed_fare")).alias("avg_observed_fare")))


def zone_ranking(zones: DataFrame, borough: str | None = None) -> DataFrame:
    """1-based positions by score (descending), then name, then id, within the borough filter."""
    order = Window.orderBy(F.col("opportunity_score").desc_nulls_last(), F.col("zone_name").asc_nulls_last(),
                           F.col("zone_id").asc())
    return (zone_slice(zones, SliceFilter(borough=borough))
            .select("zone_id", "zone_name", "borough", "opportunity_score",
                    F.row_number().over(order).cast("bigint").alias("position")))


def top_zones(zones: DataFrame, k: int = config.TOP_ZONES_K, borough: str | None = None) -> DataFrame:
    return zone_ranking(zones, borough).where(F.col("position") <= k)


def zone_score_breakdown(zones: DataFrame, borough: str | None = None, zone_id: int | None = None,
                         weights=config.SCORE_WEIGHTS) -> DataFrame:
    """The shown zone's four weighted components: the selected zone if in scope, else the best."""
    scoped = zone_slice(zones, SliceFilter(borough=borough))
    order = Window.orderBy(F.col("opportunity_score").desc_nulls_last(), F.col("zone_name").asc_nulls_last(),
                           F.col("zone_id").asc())
    ranked = scoped.withColumn("_position", F.row_number().over(order))
    selected = (F.col("zone_id") == F.lit(int(zone_id))) if zone_id is not None else F.lit(False)
    pick = ranked.withColumn("_pick", F.row_number().over(
        Window.orderBy(selected.desc(), F.col("_position").asc())))
    shown = pick.where(F.col("_pick") == 1)
    parts = [F.struct(F.lit(label).alias("component"), F.lit(float(w)).alias("weight"),
                      F.col(column).cast("double").alias("value"))
             for (label, w), column in zip(weights, COMPONENT_COLUMNS)]
    return (shown.select("zone_id", "opportunity_score", F.inline(F.array(*parts)))
            .select("zone_id", "component", "weight", "value", "opportunity_score"))


def hourly_in_scope(hourly: DataFrame, zones: DataFrame, borough: str | None = None,
                    zone_id: int | None = None) -> DataFrame:
    """Hourly rows of ranked zones within the borough filter, narrowed to one zone if given."""
    scope = bounded_broadcast(zone_slice(zones, SliceFilter(borough=borough)).select("zone_id"), zone_bound())
    out = hourly.join(scope, "zone_id", "left_semi").select(*hourly.columns)
    if zone_id is not None:
        out = out.where(F.col("zone_id") == F.lit(int(zone_id)))
    return out


def weekday_hour_grid(in_scope: DataFrame) -> DataFrame:
    """All 168 weekday-hour cells: summed trips per observed day, 0 where no row is in scope."""
    sums = in_scope.groupBy("day_of_week", "pickup_hour").agg(
        F.sum("avg_completed_trips_per_observed_day").alias("value"))
    cells = in_scope.sparkSession.range(CELLS).select(
        (F.col("id") / 24).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("pickup_hour"))
    # At most one row per weekday-hour cell: 168.
    return (cells.join(F.broadcast(sums), ["day_of_week", "pickup_hour"], "left")
            .select("day_of_week", "pickup_hour", F.coalesce("value", F.lit(0.0)).alias("value")))


def demand_heatmap(grid: DataFrame, floor: float = config.HEATMAP_FLOOR) -> DataFrame:
    """Cell level = max(floor, value / max(grid maximum, 1))."""
    peak = F.greatest(F.max("value").over(Window.partitionBy()), F.lit(1.0))
    return grid.withColumn("level", F.greatest(F.lit(float(floor)), F.col("value") / peak))


def _panel(name: str, df: DataFrame, order: list) -> DataFrame:
    cols = sorted(df.columns)
    return df.select(F.lit(name).alias("panel"),
                     F.row_number().over(Window.orderBy(*order)).cast("int").alias("item"),
                     F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"))


def dashboard_view(market: DataFrame, zones: DataFrame, hourly: DataFrame, f: SliceFilter = SliceFilter(),
                   zone_id: int | None = None, k: int = config.TOP_ZONES_K) -> DataFrame:
    """Every panel of one filter state as (panel, item, record) rows.

    The heatmap follows the shown zone of the breakdown: the selected zone when it is in the
    borough filter, else the best-ranked one.
    """
    rollup = market_rollup(market_slice(market, f))
    breakdown = zone_score_breakdown(zones, f.borough, zone_id)
    shown = breakdown.select("zone_id").distinct()
    # The shown zone: one row at most.
    in_scope = hourly_in_scope(hourly, zones, f.borough).join(F.broadcast(shown), "zone_id", "left_semi")
    heat = demand_heatmap(weekday_hour_grid(in_scope))
    parts = [
        _panel("kpis", slice_kpis(market, zones, f), [F.lit(1)]),
        _panel("series", operator_month_series(rollup), [F.col("pickup_month"), F.col("operator")]),
        _panel("ranking", top_zones(zones, k, f.borough), [F.col("position")]),
        _panel("breakdown", breakdown, [F.col("weight").desc()]),
        _panel("heatmap", heat, [F.col("day_of_week"), F.col("pickup_hour")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
