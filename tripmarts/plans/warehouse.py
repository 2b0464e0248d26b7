"""The warehouse as a graph of lazy DataFrames, and the build that stores its marts.

Staging, conformed trips and the fact stay lazy views: Catalyst inlines them into every mart's
plan, so each mart reads only the columns it needs and the window filter reaches the scan.
Dimensions and marts are small and are stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmarts.config import Window
from tripmarts.operators import cells, conform, marts, scoring, staging, star
from tripmarts.sources.store import TableStore, published
from tripmarts.sources.tables import RawSources

STORED_TABLES = ("dim_zone", "dim_service", "dim_date", "market_overview", "fare_positioning",
                 "hourly_demand", "market_concentration", "zone_opportunity")
VIEW_RELATIONS = ("stage_taxi_trips", "stage_app_trips", "conformed_trips", "zone_yearly_metrics",
                  "fct_trips")


@dataclass
class TripWarehouse:
    """Every layer of the warehouse, built lazily from the raw sources."""

    sources: RawSources
    window: Window = field(default_factory=Window)

    @cached_property
    def staged_taxi(self) -> DataFrame:
        return staging.stage_taxi_trips(self.sources.taxi, self.window)

    @cached_property
    def staged_app(self) -> DataFrame:
        return staging.stage_app_trips(self.sources.app, self.window)

    @cached_property
    def conformed(self) -> DataFrame:
        return conform.conformed_trips(self.staged_taxi, self.staged_app)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fct_trips(self.conformed)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return star.dim_zone(self.sources.zones)

    @cached_property
    def dim_service(self) -> DataFrame:
        return star.dim_service(self.conformed)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.conformed)

    @cached_property
    def zone_year(self) -> DataFrame:
        return scoring.zone_yearly_metrics(self.conformed)

    @cached_property
    def market_overview(self) -> DataFrame:
        return marts.market_overview(self.fact, self.dim_zone)

    @cached_property
    def fare_positioning(self) -> DataFrame:
        return marts.fare_positioning(self.fact)

    @cached_property
    def hourly_demand(self) -> DataFrame:
        return marts.hourly_demand(self.fact)

    @cached_property
    def market_concentration(self) -> DataFrame:
        return marts.market_concentration(self.fact)

    @cached_property
    def zone_opportunity(self) -> DataFrame:
        return scoring.zone_opportunity(self.zone_year, self.dim_zone)

    def relation(self, name: str) -> DataFrame:
        aliases = {"stage_taxi_trips": "staged_taxi", "stage_app_trips": "staged_app",
                   "conformed_trips": "conformed", "fct_trips": "fact", "zone_yearly_metrics": "zone_year"}
        return getattr(self, aliases.get(name, name))


@dataclass
class BuiltWarehouse:
    """Stored dimensions and marts of one build, read back from storage, plus the lazy layers."""

    lazy: TripWarehouse
    tables: dict[str, DataFrame]
    cells: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return self.lazy.relation(name)


def materialize(spark: SparkSession, wh: TripWarehouse, store: TableStore | None = None,
                with_trip_keys: bool = False) -> BuiltWarehouse:
    """Stores the dimensions and marts and registers staging, conformed and fact as views.

    The trips are read once: they collapse into stored trip cells (date x hour x zone x
    operator), and every dimension and mart is derived from the stored cells. The cells are
    also the build's lineage cut: a lost executor recomputes marts from them, not from trips.
    """
    store = store or TableStore(spark)
    for name in VIEW_RELATIONS:
        store.view(name, wh.relation(name))
    first = store.store_all({"trip_cells": cells.trip_cells(wh.conformed, with_trip_keys), "dim_zone": wh.dim_zone})
    cell_table, zone_dim = first["trip_cells"], first["dim_zone"]
    tables: dict[str, DataFrame] = {"dim_zone": zone_dim}
    tables.update(store.store_all(cells.dimensions_and_marts(cell_table, zone_dim)))
    tables = {name: tables[name] for name in STORED_TABLES}
    lazy = TripWarehouse(wh.sources, wh.window)
    lazy.__dict__["zone_year"] = cells.zone_yearly_metrics(cell_table)
    store.view("zone_yearly_metrics", lazy.zone_year)
    store.publish("warehouse", (*STORED_TABLES, "trip_cells"))
    return BuiltWarehouse(lazy, tables, cell_table)


def stored_marts(spark: SparkSession, root: str | None = None) -> dict[str, DataFrame]:
    """Dimensions, marts and trip cells of the last build under the shared root, of this or an earlier session.

    Views and exports take them in place of the raw trips.
    """
    return published(spark, "warehouse", root)


def build(spark: SparkSession, sources: RawSources, window: Window = Window(),
          store: TableStore | None = None) -> BuiltWarehouse:
    return materialize(spark, TripWarehouse(sources, window), store)
