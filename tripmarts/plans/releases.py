"""Monthly releases of the marts, each stored whole and kept.

A release adds the trip cells of newly landed files to those of the release before and derives its
tables from them, so it reads only the new trips. A log in storage says which releases are complete;
readers go by it and never see one that is half written or that the publication gate has blocked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from tripmarts.config import Window
from tripmarts.operators import cells
from tripmarts.plans import dashboard
from tripmarts.plans.warehouse import STORED_TABLES, TripWarehouse
from tripmarts.sources.deliveries import LINEAGE
from tripmarts.sources.loads import SERVICE_FEEDS, file_month
from tripmarts.sources.store import TableStore, new_run_id, write_together
from tripmarts.sources.tables import APP, TAXI, RawSources

LOG_SCHEMA = "number int, release_month date, release string, status string"

COMPLETE, BLOCKED, RESTORED = "complete", "blocked", "restored"


class Releases:
    """The releases in the run folder of a store; a later session continues them with the same run id."""

    def __init__(self, spark: SparkSession, store: TableStore, window: Window = Window()):
        self.spark, self.window = spark, window
        self.folder = f"{store.run_dir}/releases"
        spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").json(f"{self.folder}/log")

    def log(self) -> list[Row]:
        """What was released, blocked or restored, in order: one row for each."""
        return self.spark.read.schema(LOG_SCHEMA).json(f"{self.folder}/log").orderBy("number").collect()

    def _record(self, month: dt.date, release: str, status: str) -> None:
        self.spark.createDataFrame([(len(self.log()) + 1, month, release, status)], LOG_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.folder}/log")

    def _path(self, table: str, release: str) -> str:
        return f"{self.folder}/{table}/release={release}"

    def make(self, month: dt.date, files: RawSources, provenance: DataFrame) -> str:
        """Releases the marts of all files up to `month`, given the files since the release before; returns the status.

        A month that is released already stays as it is. The trips of a blocked release are in the next one.
        """
        made = [e for e in self.log() if e["status"] != RESTORED]
        if any(e["release_month"] == month and e["status"] == COMPLETE for e in made):
            return COMPLETE
        if any(e["release_month"] > month for e in made):
            raise ValueError(f"a month after {month:%Y-%m} has been released")
        before, release, read = [e for e in made if e["release_month"] < month], new_run_id(), self.spark.read.parquet
        wh = TripWarehouse(files, self.window)
        trip_cells = cells.trip_cells(wh.conformed)
        if before:
            trip_cells = cells.add_cells(read(self._path("trip_cells", before[-1]["release"])), trip_cells)
        write_together({self._path("trip_cells", release): trip_cells, self._path("dim_zone", release): wh.dim_zone,
                        self._path("provenance", release): provenance})
        tables = cells.dimensions_and_marts(read(self._path("trip_cells", release)), read(self._path("dim_zone", release)))
        write_together({self._path(name, release): df for name, df in tables.items()})
        stored = {name: read(self._path(name, release)) for name in (*STORED_TABLES, "trip_cells", "provenance")}
        gate = dashboard.check_publishable(dashboard.datasets(stored, stored["trip_cells"], stored["provenance"]))
        status = BLOCKED if gate.where("not passed").count() else COMPLETE
        self._record(month, release, status)
        return status

    def restore(self, month: dt.date) -> None:
        """Makes an earlier release the current one again; those after it are kept."""
        found = [e["release"] for e in self.log() if e["release_month"] == month and e["status"] == COMPLETE]
        if not found:
            raise ValueError(f"{month:%Y-%m} has no complete release")
        self._record(month, found[0], RESTORED)

    def current(self) -> dict[str, DataFrame]:
        """The tables of the release made or restored last."""
        shown = [e["release"] for e in self.log() if e["status"] != BLOCKED]
        if not shown:
            raise FileNotFoundError(f"no complete release in {self.folder}")
        return {name: self.spark.read.parquet(self._path(name, shown[-1])) for name in STORED_TABLES}

    def fare_history(self) -> DataFrame:
        """Trips and average fare of each month and operator in every complete release, and the trips it added."""
        complete = [(e["release"], e["release_month"]) for e in self.log() if e["status"] == COMPLETE]
        months = self.spark.createDataFrame(complete, "release string, release_month date")
        if not complete:
            return months.selectExpr("release_month", "release_month as pickup_month", "release as operator", "0L as completed_trips",
                                     "0D as avg_observed_fare", "0L as trips_added")
        fares = self.spark.read.parquet(f"{self.folder}/fare_positioning").join(F.broadcast(months), "release")
        earlier = F.lag("completed_trips", 1, 0).over(Over.partitionBy("pickup_month", "operator").orderBy("release_month"))
        return fares.select("release_month", "pickup_month", "operator", "completed_trips", "avg_observed_fare",
                            F.when(F.col("release_month") > F.lit(complete[0][1]), F.col("completed_trips") - earlier).alias("trips_added"))


def monthly_releases(spark: SparkSession, feeds: dict[str, DataFrame], zones: DataFrame, accounts: DataFrame, first_release: dt.date,
                     window: Window = Window(), store: TableStore | None = None) -> Releases:
    """Makes the releases that the current deliveries call for: one up to `first_release`, one for each later file month.

    `feeds` holds the raw rows by service type and `accounts` their deliveries. Files whose name tells no
    month are in the first release.
    """
    releases = Releases(spark, store or TableStore(spark), window)
    current = accounts.where("status = 'current'").withColumn("month", F.greatest(file_month("path"), F.lit(first_release)))
    # One row for each monthly file; the names reach the scan as a filter.
    files = current.select("month", "service_type", "path").collect()
    for month in sorted({f["month"] for f in files}):
        new = {SERVICE_FEEDS[service]: rows.where(F.col("source_file").isin([
            f["path"] for f in files if (f["month"], f["service_type"]) == (month, service)])).dropDuplicates(list(LINEAGE))
            for service, rows in feeds.items()}
        provenance = current.where(F.col("month") <= F.lit(month)).agg(
            F.lit("local").alias("source_mode"), F.max("landed_at").alias("loaded_at"), (F.count("*") + 1).cast("int").alias("source_file_count"),
            F.sum("held_rows").alias("row_count"))
        releases.make(month, RawSources(new[TAXI], new[APP], zones), provenance)
    return releases
