"""Runnable jobs: each reads the raw tables of a folder and returns one result DataFrame.

Every job takes `(spark, source_dir)` plus keyword parameters with the warehouse defaults, so a
scheduler can run any of them on a folder of `<table>.parquet` inputs. Jobs that store tables
write them under the shared folder of the session (see `tripmarts.sources.store`) and return
the stored copy. Dashboard views and exports take the marts of an earlier build as `marts` (see
`tripmarts.plans.warehouse.stored_marts`); without them they read the trips once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.config import Window
from tripmarts.functions import columns as C
from tripmarts.operators import (cells, comparison, conform, demand_model, launch_areas, marts, operations, quality, reports, scoring,
                                 segments, slices, staging)
from tripmarts.plans import build, dashboard, incremental, releases
from tripmarts.plans.warehouse import TripWarehouse, materialize
from tripmarts.sources import contracts, deliveries, loads
from tripmarts.sources import tables as T
from tripmarts.sources.store import TableStore
from tripmarts.sources.tables import RawSources

Marts = Mapping[str, DataFrame] | None


def warehouse(spark: SparkSession, source_dir: str, window: Window = Window()) -> TripWarehouse:
    """The lazy warehouse over the raw tables of `source_dir`."""
    return TripWarehouse(RawSources.read(spark, source_dir), window)


def _staged_union(wh: TripWarehouse) -> DataFrame:
    return wh.staged_taxi.unionByName(wh.staged_app)


# Staging ------------------------------------------------------------------------------------

def type_taxi_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxi rows renamed and strictly cast; no filter."""
    return staging.type_taxi_trips(T.read_table(spark, source_dir, T.TAXI))


def type_app_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """App rows renamed and strictly cast; no filter."""
    return staging.type_app_trips(T.read_table(spark, source_dir, T.APP))


def valid_taxi_trips(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Typed taxi rows that pass every validity rule and the window."""
    return staging.valid_taxi_trips(type_taxi_trips(spark, source_dir), window)


def valid_app_trips(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Typed app rows that pass every validity rule (no total rule) and the window."""
    return staging.valid_app_trips(type_app_trips(spark, source_dir), window)


def analysis_window(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Raw taxi rows whose pickup lies in the half-open window."""
    return staging.analysis_window(T.read_table(spark, source_dir, T.TAXI), "tpep_pickup_datetime", window)


def _both_feeds(spark: SparkSession, source_dir: str, taxi_cols, app_cols) -> DataFrame:
    taxi = T.read_table(spark, source_dir, T.TAXI).select(*taxi_cols(config.TAXI_SERVICE_TYPE))
    app = T.read_table(spark, source_dir, T.APP).select(*app_cols(config.APP_SERVICE_TYPE))
    return taxi.unionByName(app)


def trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip minutes of every raw row of both feeds, by whole-second boundaries crossed."""
    def cols(pickup, dropoff):
        return lambda service: [F.lit(service).alias("service_type"), "source_file", "source_row_number",
                                C.trip_minutes(pickup, dropoff).alias("trip_minutes")]
    return _both_feeds(spark, source_dir, cols("tpep_pickup_datetime", "tpep_dropoff_datetime"),
                       cols("pickup_datetime", "dropoff_datetime"))


def app_total_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total charged on every raw app row, NULL parts as zero."""
    raw = T.read_table(spark, source_dir, T.APP)
    return raw.select("source_file", "source_row_number",
                      C.app_total_amount("base_passenger_fare", "tolls", "sales_tax", "congestion_surcharge",
                                         "airport_fee", "tips").alias("total_amount"))


def trip_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip id of every raw row of both feeds."""
    def cols(service):
        return [F.lit(service).alias("service_type"), "source_file", "source_row_number",
                C.trip_id(service, "source_file", "source_row_number").alias("trip_id")]
    return _both_feeds(spark, source_dir, cols, cols)


def operator_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct licence code (NULL included) with its operator and raw trip count."""
    raw = T.read_table(spark, source_dir, T.APP)
    return (raw.groupBy("hvfhs_license_num").agg(F.count(F.lit(1)).alias("trips"))
            .select("hvfhs_license_num", C.decode_operator("hvfhs_license_num").alias("operator"), "trips"))


def stage_taxi_trips(spark: SparkSession, source_dir: str, window: Window = Window(),
                     store: TableStore | None = None) -> DataFrame:
    """Staged taxi trips, exposed as the `stage_taxi_trips` view."""
    return (store or TableStore(spark)).view("stage_taxi_trips", warehouse(spark, source_dir, window).staged_taxi)


def stage_app_trips(spark: SparkSession, source_dir: str, window: Window = Window(),
                    store: TableStore | None = None) -> DataFrame:
    """Staged app trips, exposed as the `stage_app_trips` view."""
    return (store or TableStore(spark)).view("stage_app_trips", warehouse(spark, source_dir, window).staged_app)


def rejected_trip_quarantine(spark: SparkSession, source_dir: str, window: Window = Window(),
                             store: TableStore | None = None) -> DataFrame:
    """Every raw row staging drops, with the first rule it breaks, stored as a table."""
    taxi = staging.rejected_trips(T.read_table(spark, source_dir, T.TAXI), config.TAXI_SERVICE_TYPE, window)
    app = staging.rejected_trips(T.read_table(spark, source_dir, T.APP), config.APP_SERVICE_TYPE, window)
    return (store or TableStore(spark)).store("rejected_trip_quarantine", taxi.unionByName(app))


# Conformed trips ----------------------------------------------------------------------------

def conformed_trips(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Staged trips of both feeds with calendar fields, rates and the airport flag; not stored."""
    return warehouse(spark, source_dir, window).conformed


def calendar_fields(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Pickup date, month start, year, weekday (Sunday 0) and hour of every staged trip."""
    staged = _staged_union(warehouse(spark, source_dir, window))
    return conform.calendar_fields(staged).select(
        "trip_id", "pickup_at", "pickup_date", "pickup_month", "pickup_year", "pickup_day_of_week",
        "pickup_hour")


def trip_rates(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Speed and fare per mile of every staged trip, NULL where the divisor is not positive."""
    staged = _staged_union(warehouse(spark, source_dir, window))
    return conform.trip_rates(staged).select(
        "trip_id", "service_type", "trip_miles", "trip_minutes", "fare_amount", "speed_mph", "fare_per_mile")


def airport_trip_flag(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Whether each staged trip starts or ends in an airport zone."""
    staged = _staged_union(warehouse(spark, source_dir, window))
    return conform.airport_trip_flag(staged).select(
        "trip_id", "service_type", "pickup_zone_id", "dropoff_zone_id", "is_airport_trip")


# Star schema --------------------------------------------------------------------------------

def fct_trips(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """The trip fact, left unstored: every consumer inlines it into its own plan."""
    return warehouse(spark, source_dir, window).fact


def dim_zone(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Zone dimension from the lookup, stored as `dim_zone`."""
    wh = warehouse(spark, source_dir)
    return (store or TableStore(spark)).store("dim_zone", wh.dim_zone)


def dim_service(spark: SparkSession, source_dir: str, window: Window = Window(),
                store: TableStore | None = None) -> DataFrame:
    """Observed service and operator combinations with their key, stored as `dim_service`."""
    wh = warehouse(spark, source_dir, window)
    return (store or TableStore(spark)).store("dim_service", wh.dim_service)


def dim_date(spark: SparkSession, source_dir: str, window: Window = Window(),
             store: TableStore | None = None) -> DataFrame:
    """Gap-free calendar over the pickup dates, stored as `dim_date`."""
    wh = warehouse(spark, source_dir, window)
    return (store or TableStore(spark)).store("dim_date", wh.dim_date)


# Marts --------------------------------------------------------------------------------------

def trips_with_borough(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Fact trips with their pickup zone's borough; trips in unknown zones drop out."""
    wh = warehouse(spark, source_dir, window)
    return marts.trips_with_borough(wh.fact, wh.dim_zone)


def market_overview(spark: SparkSession, source_dir: str, window: Window = Window(),
                    store: TableStore | None = None) -> DataFrame:
    """Fare measures and operator shares by month, borough, operator and category; stored."""
    wh = warehouse(spark, source_dir, window)
    return (store or TableStore(spark)).store("market_overview", wh.market_overview)


def borough_month_share(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Each operator's share of trips within a month and pickup borough."""
    wh = warehouse(spark, source_dir, window)
    return marts.borough_month_share(wh.fact, wh.dim_zone)


def fare_positioning(spark: SparkSession, source_dir: str, window: Window = Window(),
                     store: TableStore | None = None) -> DataFrame:
    """Fare measures and average total by month, operator and category; stored."""
    wh = warehouse(spark, source_dir, window)
    return (store or TableStore(spark)).store("fare_positioning", wh.fare_positioning)


def hourly_demand(spark: SparkSession, source_dir: str, window: Window = Window(),
                  store: TableStore | None = None) -> DataFrame:
    """Trips and trips per observed day by zone, weekday and hour; stored."""
    wh = warehouse(spark, source_dir, window)
    return (store or TableStore(spark)).store("hourly_demand", wh.hourly_demand)


def market_concentration(spark: SparkSession, source_dir: str, window: Window = Window(),
                         store: TableStore | None = None) -> DataFrame:
    """Yearly Herfindahl-Hirschman index of operator trip shares; stored."""
    wh = warehouse(spark, source_dir, window)
    return (store or TableStore(spark)).store("market_concentration", wh.market_concentration)


def operator_year_share(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Each operator's trips and share of all trips per year."""
    return marts.operator_year_share(warehouse(spark, source_dir, window).fact)


def trip_summary(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """One-row headline of the fact: trips, operators, zones, average fare, period."""
    return marts.trip_summary(warehouse(spark, source_dir, window).fact)


# Scoring ------------------------------------------------------------------------------------

def zone_yearly_metrics(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Trips, fare sum, fare count and airport trips per pickup zone and year."""
    return warehouse(spark, source_dir, window).zone_year


def zone_ratios(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Average fare and airport share per zone and year from the additive parts."""
    return scoring.zone_ratios(warehouse(spark, source_dir, window).zone_year)


def latest_year_zones(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Zone-year rows of the latest year found anywhere."""
    return scoring.latest_year_zones(warehouse(spark, source_dir, window).zone_year)


def zone_yoy_growth(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Trips of exactly the year before and growth, per zone and year."""
    return scoring.zone_yoy_growth(warehouse(spark, source_dir, window).zone_year)


def zone_percentiles(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Unrounded percentile components of the latest year's zones."""
    return scoring.zone_percentiles(warehouse(spark, source_dir, window).zone_year)


def scored_zone_labels(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Latest-year scores with borough and name; zones missing from the lookup ranked, then dropped."""
    return warehouse(spark, source_dir, window).zone_opportunity.select(
        "zone_id", "borough", "zone_name", "analysis_year", "opportunity_score")


def grain_keys(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Every key of the four hashed grains with the text it hashes: service, market, fare, demand."""
    wh = warehouse(spark, source_dir, window)
    return marts.grain_keys(wh.fact, wh.dim_zone)


def zone_opportunity(spark: SparkSession, source_dir: str, window: Window = Window(),
                     store: TableStore | None = None) -> DataFrame:
    """Flagship: latest-year zone opportunity scores, stored as the `zone_opportunity` table."""
    wh = warehouse(spark, source_dir, window)
    return (store or TableStore(spark)).store("zone_opportunity", wh.zone_opportunity)


# Data checks --------------------------------------------------------------------------------

def _lazy_tables(spark: SparkSession, source_dir: str, window: Window = Window()) -> dict[str, DataFrame]:
    """Every relation the checks address, each computed directly from the trips."""
    wh = warehouse(spark, source_dir, window)
    names = {"dim_zone", "dim_service", "dim_date", "market_overview", "fare_positioning", "hourly_demand",
             "market_concentration", "zone_opportunity", "stage_taxi_trips", "stage_app_trips",
             "conformed_trips", "zone_yearly_metrics", "fct_trips"}
    tables = {n: wh.relation(n) for n in names}
    tables["taxi_zones"] = wh.dim_zone
    tables["load_runs"] = T.read_table(spark, source_dir, T.LOADS)
    tables["load_metadata"] = loads.load_record(wh.sources.taxi, wh.sources.app, "local", loads.utc_now())
    return tables


def _cell_tables(spark: SparkSession, source_dir: str, window: Window = Window(),
                 with_trip_keys: bool = False, store: TableStore | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Trip cells (one scan of the trips, written once to the shared folder) and every relation the
    checks address: dimensions and marts derived from the cells, trip-grain layers lazy."""
    wh = warehouse(spark, source_dir, window)
    trip_cells = spark.read.parquet((store or TableStore(spark)).write(
        "trip_cells", cells.trip_cells(wh.conformed, with_trip_keys)))
    zone_dim = wh.dim_zone
    tables = {
        "dim_zone": zone_dim, "taxi_zones": zone_dim,
        "dim_service": cells.dim_service(trip_cells), "dim_date": cells.dim_date(trip_cells),
        "market_overview": cells.market_overview(trip_cells, zone_dim),
        "fare_positioning": cells.fare_positioning(trip_cells), "hourly_demand": cells.hourly_demand(trip_cells),
        "market_concentration": cells.market_concentration(trip_cells),
        "zone_opportunity": cells.zone_opportunity(trip_cells, zone_dim),
        "zone_yearly_metrics": cells.zone_yearly_metrics(trip_cells),
        "stage_taxi_trips": wh.staged_taxi, "stage_app_trips": wh.staged_app, "conformed_trips": wh.conformed,
        "fct_trips": wh.fact, "load_runs": T.read_table(spark, source_dir, T.LOADS),
    }
    return trip_cells, tables


def check_not_null(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """NULL counts of the declared not-null columns; the fact's trip ids are counted in the cells."""
    trip_cells, tables = _cell_tables(spark, source_dir, window, with_trip_keys=True)
    small = [(t, c) for t, c in quality.MART_NOT_NULL if t != "fct_trips"]
    fact_ids = trip_cells.agg(F.coalesce(F.sum("null_trip_id"), F.lit(0)).cast("bigint").alias("violating_rows")) \
        .select(F.lit("fct_trips").alias("table_name"), F.lit("trip_id").alias("column_name"), "violating_rows")
    return quality.check_not_null(tables, tuple(small)).unionByName(fact_ids)


def check_unique(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Repeated key values; mart keys come from cell-derived marts, trip ids from the fact."""
    return quality.check_unique(_cell_tables(spark, source_dir, window)[1])


def check_accepted_values(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Values outside their lists: trip-grain checks counted in the cells, load modes in the log."""
    trip_cells, tables = _cell_tables(spark, source_dir, window)
    load_checks = tuple(c for c in quality.ACCEPTED_VALUES if c[1] not in quality.TRIP_KEY_TABLES)
    return cells.unaccepted_trip_values(trip_cells).unionByName(quality.check_accepted_values(tables, load_checks))


def check_relationships(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Orphan references: the fact's counted in the cells, the hourly mart's against the zones."""
    trip_cells, tables = _cell_tables(spark, source_dir, window)
    hourly = tuple(r for r in quality.RELATIONSHIPS if r[0] != "fct_trips")
    return cells.fact_orphans(trip_cells, tables["dim_service"], tables["dim_zone"], tables["dim_date"]).unionByName(
        quality.check_relationships(tables, hourly))


def check_row_counts(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """One row when the fact and the conformed trips differ in row count."""
    wh = warehouse(spark, source_dir, window)
    return quality.check_row_counts(wh.conformed, wh.fact)


def check_ratio_reconciles(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Market rows whose stored ratios disagree with their parts."""
    return quality.check_ratio_reconciles(warehouse(spark, source_dir, window).market_overview)


def check_shares_sum(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Month-borough groups whose operator shares do not total one."""
    return quality.check_shares_sum(warehouse(spark, source_dir, window).market_overview)


def check_score_bounds(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Zones scored outside 0 to 100."""
    return quality.check_score_bounds(warehouse(spark, source_dir, window).zone_opportunity)


def check_non_negative(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Fare rows with a negative average fare or fare per paid mile."""
    return quality.check_non_negative(warehouse(spark, source_dir, window).fare_positioning)


def quality_report(spark: SparkSession, source_dir: str, window: Window = Window(),
                   exclude_tags: tuple[str, ...] = ()) -> DataFrame:
    """All declared checks of every layer as one table; pass ('sample_only',) to skip trip keys.

    The trip-grain checks are counted from trip cells (one scan of the trips), written to the
    shared folder so the dimensions and marts the other checks address reuse them.
    """
    with_keys = quality.SAMPLE_ONLY not in exclude_tags
    trip_cells, tables = _cell_tables(spark, source_dir, window, with_keys)
    trip_checks = cells.cell_checks(trip_cells, tables["dim_service"], tables["dim_zone"], tables["dim_date"],
                                    with_keys)
    conformed_rows = trip_cells.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("conformed_rows"))
    raw = _sources(spark, source_dir)
    tables["load_metadata"] = loads.load_record(raw[T.TAXI], raw[T.APP], "local", loads.utc_now())
    return quality.quality_report(tables, exclude_tags, trip_checks, conformed_rows)


# Loads --------------------------------------------------------------------------------------

def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: T.read_table(spark, source_dir, n) for n in loads.RAW_RELATIONS}


def load_raw_feeds(spark: SparkSession, source_dir: str, mode: str = "local", loaded_at=None,
                   store: TableStore | None = None) -> DataFrame:
    """Replaces the raw relations and writes the load record; returns rows held per relation."""
    result = loads.load_raw_feeds(spark, _sources(spark, source_dir), mode, loaded_at or loads.utc_now(),
                                  store or TableStore(spark))
    return result.relations


def load_metadata(spark: SparkSession, source_dir: str, mode: str = "local", loaded_at=None,
                  store: TableStore | None = None) -> DataFrame:
    """Writes the one-row load record, replacing the stored one, and returns it."""
    record = loads.load_record(T.read_table(spark, source_dir, T.TAXI), T.read_table(spark, source_dir, T.APP),
                               mode, loaded_at or loads.utc_now())
    return (store or TableStore(spark)).store("pipeline_metadata", record)


def source_row_counts(spark: SparkSession, source_dir: str, mode: str = "local") -> DataFrame:
    """Rows of each raw relation with the mode and the number of source files."""
    s = _sources(spark, source_dir)
    return loads.source_row_counts(s[T.TAXI], s[T.APP], s[T.ZONES], mode)


def source_coverage(spark: SparkSession, source_dir: str, services=("yellow", "fhvhv"),
                    first_month: str = "2023-01", last_month: str = "2026-01") -> DataFrame:
    """Raw rows per service and month named in the file names, over an inclusive range."""
    s = _sources(spark, source_dir)
    return loads.source_coverage(s[T.TAXI], s[T.APP], services, first_month, last_month)


def source_freshness(spark: SparkSession, source_dir: str, as_of_month=None) -> DataFrame:
    """Per service, how far the landed monthly files are behind an as-of month."""
    landed = T.read_table(spark, source_dir, T.LANDED)
    return loads.source_freshness(landed) if as_of_month is None else loads.source_freshness(landed, as_of_month)


def late_row_profile(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Per feed and file month, rows picked up before, inside or after that month."""
    s = _sources(spark, source_dir)
    return loads.late_row_profile(s[T.TAXI], s[T.APP], window)


def validity_retention(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Raw, kept and rejected rows per feed, in one scan per feed."""
    frames = []
    for feed, name, typer, with_total in ((config.TAXI_SERVICE_TYPE, T.TAXI, staging.type_taxi_trips, True),
                                          (config.APP_SERVICE_TYPE, T.APP, staging.type_app_trips, False)):
        typed = typer(T.read_table(spark, source_dir, name))
        frames.append(typed.agg(F.count(F.lit(1)).alias("raw_rows"),
                                F.count_if(staging.validity(with_total, window)).alias("valid_rows"))
                      .select(F.lit(feed).alias("feed"), "raw_rows", "valid_rows"))
    both = frames[0].unionByName(frames[1])
    return both.select("feed", "raw_rows", "valid_rows", (F.col("raw_rows") - F.col("valid_rows")).alias("rejected_rows"),
                       C.ratio("valid_rows", "raw_rows").alias("retention"))


# Build, export, refresh ---------------------------------------------------------------------

def build_warehouse(spark: SparkSession, source_dir: str, window: Window = Window(),
                    exclude_tags: tuple[str, ...] = build.FULL_DATA_EXCLUDES,
                    store: TableStore | None = None) -> DataFrame:
    """Stores dimensions and marts, runs the checks; returns rows per stored table.

    The outcome of the checks is stored as `quality_report`; `tripmarts.plans.build` exposes it
    together with whether the build passed.
    """
    result = build.build_warehouse(spark, RawSources.read(spark, source_dir), window, exclude_tags,
                                   store or TableStore(spark),
                                   extra_tables={"load_runs": T.read_table(spark, source_dir, T.LOADS)})
    return result.counts


def materialize_marts(spark: SparkSession, source_dir: str, window: Window = Window(),
                      store: TableStore | None = None) -> DataFrame:
    """Stores dimensions and marts as tables, leaves the trip-grain layers as views."""
    materialize(spark, warehouse(spark, source_dir, window), store or TableStore(spark))
    return build.materialized_relations(spark)


def _published(spark: SparkSession, source_dir: str, window: Window, store: TableStore, marts: Marts):
    if marts is None:
        built = materialize(spark, warehouse(spark, source_dir, window), store)
        marts = built.tables | {"trip_cells": built.cells}
    provenance = dashboard.load_provenance(T.read_table(spark, source_dir, T.LOADS),
                                           T.read_table(spark, source_dir, T.TAXI),
                                           T.read_table(spark, source_dir, T.APP))
    return dashboard.datasets(marts, marts["trip_cells"], provenance)


def check_publishable(spark: SparkSession, source_dir: str, window: Window = Window(),
                      store: TableStore | None = None, marts: Marts = None) -> DataFrame:
    """Publication gate over the six dashboard datasets."""
    return dashboard.check_publishable(_published(spark, source_dir, window, store or TableStore(spark), marts))


def export_dashboard(spark: SparkSession, source_dir: str, window: Window = Window(),
                     store: TableStore | None = None, folder: str | None = None, marts: Marts = None) -> DataFrame:
    """Validates and writes the six dataset envelopes; returns the manifest of row counts."""
    store = store or TableStore(spark)
    found = _published(spark, source_dir, window, store, marts)
    return dashboard.export_dashboard(spark, found, folder or f"{store.run_dir}/dashboard").manifest


def json_contract_read(spark: SparkSession, source_dir: str, window: Window = Window(),
                       store: TableStore | None = None, marts: Marts = None) -> DataFrame:
    """Exports the dashboard datasets, then reads the envelopes back and checks them."""
    store = store or TableStore(spark)
    folder = f"{store.run_dir}/dashboard"
    export_dashboard(spark, source_dir, window, store, folder, marts)
    return contracts.read_envelopes(spark, folder, dashboard.DATASETS)


def ordered_extracts(spark: SparkSession, source_dir: str, window: Window = Window(),
                     store: TableStore | None = None, marts: Marts = None) -> DataFrame:
    """Market, zones, fares and hourly datasets in publication order: dataset, position, JSON row."""
    found = _published(spark, source_dir, window, store or TableStore(spark), marts)
    frames = []
    for name in ("market", "zones", "fares", "hourly"):
        ordered = dashboard.ordered_extract(name, found[name])
        cols = sorted(c for c in ordered.columns if c != "position")
        frames.append(ordered.select(F.lit(name).alias("dataset"), F.col("position").cast("bigint"),
                                     F.to_json(F.struct(*cols), contracts.JSON_OPTIONS).alias("record")))
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])


def load_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current load record with the raw trip rows of both feeds."""
    return dashboard.load_provenance(T.read_table(spark, source_dir, T.LOADS),
                                     T.read_table(spark, source_dir, T.TAXI), T.read_table(spark, source_dir, T.APP))


def provenance_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Modes seen, latest load, distinct loads and reported raw rows of the load history."""
    return dashboard.provenance_rollup(T.read_table(spark, source_dir, T.LOADS))


def end_to_end_refresh(spark: SparkSession, source_dir: str, mode: str = "sample", loaded_at=None,
                       window: Window = Window(), store: TableStore | None = None) -> DataFrame:
    """Load, build with checks, export; returns the log of the three stages, whether or not they passed."""
    result = build.end_to_end_refresh(spark, _sources(spark, source_dir), T.read_table(spark, source_dir, T.LOADS),
                                      mode, loaded_at, window, store or TableStore(spark))
    return result.log(spark).select("step", "stage", "status", "failed_checks")


# Dashboard views ----------------------------------------------------------------------------

def _mart(spark: SparkSession, source_dir: str, name: str, window: Window, marts: Marts) -> DataFrame:
    return marts[name] if marts is not None else warehouse(spark, source_dir, window).relation(name)


def _marts(spark: SparkSession, source_dir: str, window: Window, marts: Marts,
           store: TableStore | None = None) -> Mapping[str, DataFrame]:
    """For views of several marts, or of one more than once: all derive from stored trip cells."""
    return marts if marts is not None else _cell_tables(spark, source_dir, window, store=store)[1]


def market_slice(spark: SparkSession, source_dir: str, year: int | None = None, borough: str | None = None,
                 service_category: str | None = None, window: Window = Window(), marts: Marts = None) -> DataFrame:
    """Market mart rows matching the optional year, borough and category filters."""
    return slices.market_slice(_mart(spark, source_dir, "market_overview", window, marts),
                               slices.SliceFilter(year, borough, service_category))


def market_rollup(spark: SparkSession, source_dir: str, year: int | None = None, borough: str | None = None,
                  service_category: str | None = None, window: Window = Window(), marts: Marts = None) -> DataFrame:
    """A market slice re-aggregated to month and operator."""
    return slices.market_rollup(market_slice(spark, source_dir, year, borough, service_category, window, marts))


def slice_kpis(spark: SparkSession, source_dir: str, year: int | None = None, borough: str | None = None,
               service_category: str | None = None, window: Window = Window(), marts: Marts = None) -> DataFrame:
    """Headline figures of one filter state."""
    found = _marts(spark, source_dir, window, marts)
    return slices.slice_kpis(found["market_overview"], found["zone_opportunity"], slices.SliceFilter(year, borough, service_category))


def filter_domains(spark: SparkSession, source_dir: str, window: Window = Window(), marts: Marts = None) -> DataFrame:
    """Values each dashboard filter offers, in code-point order."""
    found = _marts(spark, source_dir, window, marts)
    return slices.filter_domains(found["market_overview"], found["zone_opportunity"])


def operator_month_series(spark: SparkSession, source_dir: str, year: int | None = None,
                          borough: str | None = None, service_category: str | None = None,
                          window: Window = Window(), marts: Marts = None) -> DataFrame:
    """Dense month-by-operator grid of trips and average fare for a filter state."""
    found = _marts(spark, source_dir, window, marts)
    return slices.operator_month_series(market_rollup(spark, source_dir, year, borough, service_category, window, found))


def zone_ranking(spark: SparkSession, source_dir: str, borough: str | None = None,
                 window: Window = Window(), marts: Marts = None) -> DataFrame:
    """Zones ranked by score within an optional borough."""
    return slices.zone_ranking(_mart(spark, source_dir, "zone_opportunity", window, marts), borough)


def top_zones(spark: SparkSession, source_dir: str, k: int = config.TOP_ZONES_K, borough: str | None = None,
              window: Window = Window(), marts: Marts = None) -> DataFrame:
    """The k best-ranked zones within an optional borough."""
    return slices.top_zones(_mart(spark, source_dir, "zone_opportunity", window, marts), k, borough)


def score_weight_review(spark: SparkSession, source_dir: str, proposed: dict[str, float] | None = None,
                        window: Window = Window()) -> DataFrame:
    """Scores and positions under the current weights and under proposed ones, by default all alike."""
    wh = warehouse(spark, source_dir, window)
    even = {name: 1 / len(config.SCORE_WEIGHTS) for name, _ in config.SCORE_WEIGHTS}
    return scoring.score_weight_review(wh.zone_year, wh.dim_zone, proposed or even)


def zone_score_breakdown(spark: SparkSession, source_dir: str, borough: str | None = None,
                         zone_id: int | None = None, window: Window = Window(), marts: Marts = None) -> DataFrame:
    """The shown zone's four weighted score components."""
    return slices.zone_score_breakdown(_mart(spark, source_dir, "zone_opportunity", window, marts), borough, zone_id)


def hourly_in_scope(spark: SparkSession, source_dir: str, borough: str | None = None, zone_id: int | None = None,
                    window: Window = Window(), marts: Marts = None) -> DataFrame:
    """Hourly demand rows of ranked zones in the borough filter, optionally one zone."""
    found = _marts(spark, source_dir, window, marts)
    return slices.hourly_in_scope(found["hourly_demand"], found["zone_opportunity"], borough, zone_id)


def weekday_hour_grid(spark: SparkSession, source_dir: str, borough: str | None = None,
                      zone_id: int | None = None, window: Window = Window(), marts: Marts = None) -> DataFrame:
    """All 168 weekday-hour cells summing trips per observed day over the zones in scope."""
    return slices.weekday_hour_grid(hourly_in_scope(spark, source_dir, borough, zone_id, window, marts))


def demand_heatmap(spark: SparkSession, source_dir: str, borough: str | None = None, zone_id: int | None = None,
                   window: Window = Window(), marts: Marts = None) -> DataFrame:
    """Heat level of each weekday-hour cell against the busiest cell."""
    return slices.demand_heatmap(weekday_hour_grid(spark, source_dir, borough, zone_id, window, marts))


def filtered_dashboard_view(spark: SparkSession, source_dir: str, year: int | None = None,
                            borough: str | None = None, service_category: str | None = None,
                            zone_id: int | None = None, k: int = config.TOP_ZONES_K,
                            window: Window = Window(), store: TableStore | None = None, marts: Marts = None) -> DataFrame:
    """One filter state answered from marts: panel, item position and a JSON record.

    Panels: 'kpis', 'series' (month-by-operator grid), 'ranking' (top k), 'breakdown' (the
    shown zone's components) and 'heatmap' (168 cells of the shown zone, as the page draws it).
    The trips are read once into stored trip cells; the three marts a view needs derive from them.
    """
    tables = _marts(spark, source_dir, window, marts, store)
    return slices.dashboard_view(tables["market_overview"], tables["zone_opportunity"], tables["hourly_demand"],
                                 slices.SliceFilter(year, borough, service_category), zone_id, k)


def serve_dashboard_states(spark: SparkSession, source_dir: str, window: Window = Window(),
                           store: TableStore | None = None, marts: Marts = None) -> DataFrame:
    """Headline figures and best zone of every filter state the dashboard offers.

    Without `marts` they are built and stored first. The answers come from the stored marts either way,
    and so do those of later sessions that pass `stored_marts`.
    """
    if marts is None:
        marts = materialize(spark, warehouse(spark, source_dir, window), store or TableStore(spark)).tables
    return slices.dashboard_states(marts["market_overview"], marts["zone_opportunity"])


# Published analyses -------------------------------------------------------------------------

def operator_totals(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Whole-period trips, shares and weighted fare per operator."""
    return reports.operator_totals(warehouse(spark, source_dir, window).market_overview)


def borough_activity_share(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Whole-period share of trips per pickup borough."""
    return reports.borough_activity_share(warehouse(spark, source_dir, window).market_overview)


def annual_growth(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Trips per year with growth since the first year and over the year before."""
    return reports.annual_growth(warehouse(spark, source_dir, window).market_concentration)


def peak_activity_hour(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Busiest weekday and hour of each zone."""
    return reports.peak_activity_hour(warehouse(spark, source_dir, window).hourly_demand)


def volume_anomaly_check(spark: SparkSession, source_dir: str, lookback: int = 3, threshold: float = 0.5,
                         window: Window = Window()) -> DataFrame:
    """Months whose trips per service depart sharply from the months before."""
    return reports.volume_anomaly_check(warehouse(spark, source_dir, window).fact, lookback, threshold)


def approx_distinct_pickup_zones(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Trips and an approximate count of distinct pickup zones per month and operator."""
    return reports.approx_distinct_pickup_zones(warehouse(spark, source_dir, window).fact)


def approx_fare_quantiles(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Approximate median and 90th percentile fare per month and operator."""
    return reports.approx_fare_quantiles(warehouse(spark, source_dir, window).fact)


def trip_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip ids carried by more than one raw row, as repeats or re-landed files."""
    return reports.trip_key_collisions(trip_identity(spark, source_dir))


def zone_hour_baseline_forecast(spark: SparkSession, source_dir: str, forecast_start=None,
                                window: Window = Window()) -> DataFrame:
    """Next week's trips per zone and weekday-hour cell from the four weeks before."""
    fact = warehouse(spark, source_dir, window).fact
    if forecast_start is None:
        return reports.zone_hour_baseline_forecast(fact)
    return reports.zone_hour_baseline_forecast(fact, forecast_start)


def forecast_backtest(spark: SparkSession, source_dir: str, first_origin=None, last_origin=None,
                      window: Window = Window()) -> DataFrame:
    """Rolling-origin error of the weekly zone-hour baseline."""
    fact = warehouse(spark, source_dir, window).fact
    kwargs = {k: v for k, v in (("first_origin", first_origin), ("last_origin", last_origin)) if v is not None}
    return reports.forecast_backtest(fact, **kwargs)


# Operations ---------------------------------------------------------------------------------

def peak_concurrent_trips(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Most trips each operator had under way at once on each day, and when."""
    return operations.peak_concurrent_trips(warehouse(spark, source_dir, window).fact)


def corridor_flows(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Trips, return traffic, fare and duration from zone to zone."""
    return operations.corridor_flows(warehouse(spark, source_dir, window).fact)


def pickup_wait_times(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """How long riders of each app operator waited for their pickup in each zone."""
    return operations.pickup_wait_times(staging.valid_app_requests(T.read_table(spark, source_dir, T.APP), window))


def implied_rate_card(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Base fare and rates per mile and minute that each operator's fares imply."""
    return operations.implied_rate_card(warehouse(spark, source_dir, window).fact)


def matched_fare_gap(spark: SparkSession, source_dir: str, window: Window = Window()) -> DataFrame:
    """Fare difference of each pair of operators on like trips."""
    return operations.matched_fare_gap(warehouse(spark, source_dir, window).fact)


def zone_demand_segments(spark: SparkSession, source_dir: str, k: int = segments.SEGMENTS, window: Window = Window()) -> DataFrame:
    """Pickup zones grouped by when in the week they are busy."""
    return segments.zone_demand_segments(warehouse(spark, source_dir, window).fact, k)


def launch_area_growth(spark: SparkSession, source_dir: str, size: int = launch_areas.AREA_ZONES, window: Window = Window()) -> DataFrame:
    """From every zone, an area grown so that most trips start and end inside it."""
    return launch_areas.launch_area_growth(warehouse(spark, source_dir, window).fact, size)


def resolve_redeliveries(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stores each monthly file's rows once, as `held_<feed table>`; returns the account of all deliveries."""
    store, s = store or TableStore(spark), _sources(spark, source_dir)
    feeds = deliveries.by_service(s[T.TAXI], s[T.APP])
    accounts = store.store("deliveries", deliveries.deliveries(feeds, T.read_table(spark, source_dir, T.LANDED)))
    for service, name in loads.SERVICE_FEEDS.items():
        store.store(f"held_{name}", deliveries.held_rows(feeds[service], service, accounts))
    return accounts


def compare_builds(spark: SparkSession, source_dir: str, window: Window = Window(), store: TableStore | None = None,
                   old: Marts = None, new: Marts = None) -> DataFrame:
    """Every mart figure that differs between two builds.

    By default the old build takes all rows as landed, the new one each monthly file once. Each reads the
    trips once.
    """
    store, s = store or TableStore(spark), _sources(spark, source_dir)
    feeds = deliveries.by_service(s[T.TAXI], s[T.APP])

    def tables(name: str, taxi: DataFrame, app: DataFrame) -> dict[str, DataFrame]:
        wh = TripWarehouse(RawSources(taxi, app, s[T.ZONES]), window)
        return cells.dimensions_and_marts(spark.read.parquet(store.write(name, cells.trip_cells(wh.conformed))), wh.dim_zone)

    if new is None:
        accounts = spark.read.parquet(store.write("deliveries", deliveries.deliveries(feeds, T.read_table(spark, source_dir, T.LANDED))))
        held = {loads.SERVICE_FEEDS[service]: deliveries.held_rows(rows, service, accounts) for service, rows in feeds.items()}
        new = tables("held_trip_cells", held[T.TAXI], held[T.APP])
    return comparison.compare_builds(old if old is not None else tables("landed_trip_cells", s[T.TAXI], s[T.APP]), new)


def monthly_releases(spark: SparkSession, source_dir: str, first_release: dt.date = dt.date(2025, 6, 1), window: Window = Window(),
                     store: TableStore | None = None) -> DataFrame:
    """Releases the marts month by month as files land; returns the fare figures of every release."""
    store, s = store or TableStore(spark), _sources(spark, source_dir)
    feeds = deliveries.by_service(s[T.TAXI], s[T.APP])
    accounts = spark.read.parquet(store.write("deliveries", deliveries.deliveries(feeds, T.read_table(spark, source_dir, T.LANDED))))
    return releases.monthly_releases(spark, feeds, s[T.ZONES], accounts, first_release, window, store).fare_history()


def source_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each column of each monthly file is filled, and which codes are new in it."""
    s = _sources(spark, source_dir)
    return deliveries.source_drift(deliveries.by_service(s[T.TAXI], s[T.APP]))


# Incremental upkeep -------------------------------------------------------------------------

def incremental_month_merge(spark: SparkSession, source_dir: str, cutoff=None, window: Window = Window(),
                            store: TableStore | None = None) -> DataFrame:
    """Fact of files before the cutoff, then each later month's files upserted by trip id."""
    s = _sources(spark, source_dir)
    kwargs = {"cutoff": cutoff} if cutoff is not None else {}
    inc = incremental.run_incremental(spark, s[T.TAXI], s[T.APP], window=window, store=store, **kwargs)
    return inc.fact()


def late_trip_backfill(spark: SparkSession, source_dir: str, cutoff=None, window: Window = Window(),
                       store: TableStore | None = None) -> DataFrame:
    """Fare mart stored before the merges, then recomputed only for the months they touched."""
    s = _sources(spark, source_dir)
    kwargs = {"cutoff": cutoff} if cutoff is not None else {}
    inc = incremental.run_incremental(spark, s[T.TAXI], s[T.APP], window=window, store=store, **kwargs)
    inc.backfill_fares()
    return inc.fares()


def zone_demand_model(spark: SparkSession, source_dir: str, window: Window = Window(), refit_weeks: int = 13,
                      first_origin=None, last_origin=None) -> DataFrame:
    """Gradient-boosted zone-hour forecast scored for every week against the weekly baseline."""
    fact = warehouse(spark, source_dir, window).fact
    kwargs = {k: v for k, v in (("first_origin", first_origin), ("last_origin", last_origin)) if v is not None}
    return demand_model.zone_demand_backtest(spark, fact, refit_weeks=refit_weeks, store=TableStore(spark), **kwargs)
