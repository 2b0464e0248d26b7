"""Warehouse build, its data checks, and the end-to-end refresh (load, build, export).

The refresh runs its stages in order and stops at the first failure; the outcome and time of every
stage are in the run log that it stores and returns.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.config import Window
from tripmarts.operators import cells, quality, staging
from tripmarts.plans import dashboard
from tripmarts.plans.warehouse import STORED_TABLES, VIEW_RELATIONS, BuiltWarehouse, TripWarehouse, materialize
from tripmarts.sources import loads
from tripmarts.sources.store import TableStore, relation_kind
from tripmarts.sources.tables import APP, TAXI, RawSources

FULL_DATA_EXCLUDES = (quality.SAMPLE_ONLY,)


@dataclass
class BuildResult:
    warehouse: BuiltWarehouse
    counts: DataFrame
    report: DataFrame
    failed_checks: list[tuple]

    @property
    def passed(self) -> bool:
        return not self.failed_checks


def check_tables(built: BuiltWarehouse, extra: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every relation the checks address, by name."""
    names = set(STORED_TABLES) | set(VIEW_RELATIONS)
    tables = {n: built[n] for n in names}
    tables["taxi_zones"] = built["dim_zone"]
    tables.update(extra or {})
    return tables


def table_counts(tables: dict[str, DataFrame], names=STORED_TABLES) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names])


def build_warehouse(spark: SparkSession, sources: RawSources, window: Window = Window(),
                    exclude_tags: tuple[str, ...] = (), store: TableStore | None = None,
                    extra_tables: dict[str, DataFrame] | None = None) -> BuildResult:
    """Stores dimensions and marts, keeps staging, conformed and fact as views, runs the checks.

    The report is stored as the `quality_report` table; a failing check marks the build failed.
    """
    store = store or TableStore(spark)
    with_trip_keys = quality.SAMPLE_ONLY not in exclude_tags
    built = materialize(spark, TripWarehouse(sources, window), store, with_trip_keys)
    tables = check_tables(built, extra_tables)
    counts = store.store("build_table_counts", table_counts(tables))
    trip_checks = cells.cell_checks(built.cells, tables["dim_service"], tables["dim_zone"], tables["dim_date"],
                                    with_trip_keys)
    conformed_rows = built.cells.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("conformed_rows"))
    # A build of tables that no load has recorded has no load to check.
    unrecorded = tuple(n for n in ("load_metadata", "load_runs") if n not in tables)
    report = store.store("quality_report", quality.quality_report(tables, exclude_tags, trip_checks, conformed_rows, unrecorded))
    failed = [tuple(r) for r in report.where(F.col("status") == "fail").collect()]
    return BuildResult(built, counts, report, failed)


def materialized_relations(spark: SparkSession) -> DataFrame:
    """Each relation of a build with its kind in the session catalog: 'table' or 'view'."""
    names = list(STORED_TABLES) + list(VIEW_RELATIONS)
    return spark.createDataFrame([(n, relation_kind(spark, n)) for n in names], "relation string, kind string")


@dataclass
class StageLog:
    stage: str
    status: str = "not_run"
    seconds: float | None = None
    failed_checks: int | None = None
    message: str | None = None


@dataclass
class RefreshResult:
    """What a refresh did; the manifest and folder of the export are None unless it got there."""

    stages: list[StageLog]
    manifest: DataFrame | None = None
    export_folder: str | None = None

    @property
    def passed(self) -> bool:
        return all(s.status == "passed" for s in self.stages)

    def log(self, spark: SparkSession) -> DataFrame:
        rows = [(i, s.stage, s.status, s.failed_checks, s.seconds, s.message) for i, s in enumerate(self.stages, 1)]
        return spark.createDataFrame(rows, "step int, stage string, status string, failed_checks bigint, seconds double, message string")


def end_to_end_refresh(spark: SparkSession, sources: dict[str, DataFrame], load_runs: DataFrame,
                       mode: str = "sample", loaded_at: dt.datetime | None = None,
                       window: Window = Window(), store: TableStore | None = None) -> RefreshResult:
    """Load raw feeds, build with checks, export six datasets; a stage runs only if the one before passed.

    'sample' runs all checks, 'local' leaves out those on trip keys. A build with a failing check has
    failed. The log, stored as `refresh_log` after every stage, lists all three stages whatever happens.
    """
    store = store or TableStore(spark)
    load, build, export = stages = [StageLog("load_raw_feeds"), StageLog("build_warehouse"), StageLog("export_dashboard")]
    result = RefreshResult(stages)

    @contextmanager
    def recorded(stage: StageLog) -> Iterator[None]:
        start, stage.status = time.monotonic(), "passed"
        try:
            yield
        except Exception as exc:
            stage.status, stage.message = "failed", str(exc)
        stage.seconds = time.monotonic() - start
        store.store("refresh_log", result.log(spark))

    with recorded(load):
        loaded = loads.load_raw_feeds(spark, sources, mode, loaded_at or loads.utc_now(), store)
    if load.status == "passed":
        with recorded(build):
            raw = RawSources(*[spark.table(name) for name in loads.RAW_RELATIONS])
            built = build_warehouse(spark, raw, window, FULL_DATA_EXCLUDES if mode == "local" else (), store,
                                    extra_tables={"load_metadata": loaded.record, "load_runs": loaded.record})
            build.failed_checks = len(built.failed_checks)
            if not built.passed:
                raise ValueError(f"failing checks: {built.failed_checks}")
    if build.status == "passed":
        with recorded(export):
            provenance = dashboard.load_provenance(load_runs, raw.taxi, raw.app)
            found = dashboard.datasets(built.warehouse, built.warehouse.cells, provenance)
            result.manifest = dashboard.export_dashboard(spark, found, f"{store.run_dir}/dashboard").manifest
            result.export_folder = f"{store.run_dir}/dashboard"
    return result


SOURCE_COLUMNS = {TAXI: staging.TAXI_SOURCE_COLUMNS, APP: staging.APP_SOURCE_COLUMNS}


def warehouse_from_files(spark: SparkSession, paths: dict[str, str], mode: str = "local", loaded_at: dt.datetime | None = None,
                         window: Window = Window(), store: TableStore | None = None) -> BuildResult:
    """Loads the landed files of both feeds and the zone lookup, and builds the warehouse from them.

    `paths` gives a file, folder or glob for each raw relation; see `loads.landed_sources`. The raw
    relations and the load record are replaced, the dimensions and marts stored and the checks reported.
    """
    store = store or TableStore(spark)
    sources = loads.landed_sources(spark, paths, mode, SOURCE_COLUMNS)
    loaded = loads.load_raw_feeds(spark, sources, mode, loaded_at or loads.utc_now(), store)
    raw = RawSources(*[spark.table(name) for name in loads.RAW_RELATIONS])
    return build_warehouse(spark, raw, window, FULL_DATA_EXCLUDES if mode == "local" else (), store,
                           extra_tables={"load_metadata": loaded.record, "load_runs": loaded.record})
