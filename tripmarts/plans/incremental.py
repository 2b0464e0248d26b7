"""Incremental upkeep of a stored trip fact: upsert newly landed monthly files by trip id.

The fact is stored partitioned by pickup_month. A merge stages the new files, finds the months
it touches (months of the new rows, and months that may hold an older copy of a new trip id),
and rewrites only those partitions. The fare mart, also stored by month, is then recomputed for
the touched months only. Every merge is logged in storage before it changes the fact, so another
session can complete it and go on.

A trip id hashes the service, the file's base name and the row number, so an older copy of a new
id can only come from an earlier landing of a file with the same base name. A small index of
(service, base name, pickup month) per landing answers where such copies may lie, so a merge
never scans the stored fact's ids.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.config import Window
from tripmarts.functions import columns as C
from tripmarts.operators import conform, marts, staging, star
from tripmarts.sources.loads import file_month
from tripmarts.sources.store import TableStore, new_run_id

FACT_TABLE = "fct_trips_incremental"
FARE_TABLE = "fare_positioning_incremental"
LOG_TABLE = "merged_files"
MONTH_FILES = 8
"""Most files that a merge writes for a month."""


def _fact_of(taxi: DataFrame, app: DataFrame, window: Window) -> DataFrame:
    conformed = conform.conformed_trips(staging.stage_taxi_trips(taxi, window), staging.stage_app_trips(app, window))
    return star.fct_trips(conformed)


def _one_per_trip(fact: DataFrame) -> DataFrame:
    """Rows sharing a trip id carry identical fact columns, so any one of them represents it."""
    return fact.dropDuplicates(["trip_id"])


def _file_months(taxi: DataFrame, app: DataFrame) -> DataFrame:
    """Pickup months each landed file's rows fall in, per service and base name (raw rows, so a
    superset of where its staged rows can be)."""
    def months(df: DataFrame, service: str, pickup: str) -> DataFrame:
        return df.select(F.lit(service).alias("service_type"), C.base_name("source_file").alias("base_name"),
                         F.trunc(F.col(pickup).cast("date"), "month").alias("pickup_month"))
    both = months(taxi, config.TAXI_SERVICE_TYPE, "tpep_pickup_datetime").unionByName(
        months(app, config.APP_SERVICE_TYPE, "pickup_datetime"))
    return both.where(F.col("pickup_month").isNotNull()).distinct()


def _months(df: DataFrame) -> list[dt.date]:
    """Distinct pickup months of a relation: a short list, bounded by the months of the window."""
    return sorted(r[0] for r in df.select("pickup_month").distinct().collect() if r[0] is not None)


@dataclass
class MergeStep:
    file_month: dt.date | None
    files: list[str]
    rows: int
    touched_months: list[dt.date]
    rewritten: str | None = None
    """Folder of the touched months as the merge leaves them."""


STEP_SCHEMA = "file_month date, files array<string>, merged_rows bigint, touched_months array<date>, rewritten string"


@dataclass
class IncrementalFact:
    """A stored, month-partitioned trip fact keyed by trip id, with its fare mart and merge log."""

    spark: SparkSession
    store: TableStore
    window: Window = field(default_factory=Window)
    steps: list[MergeStep] = field(default_factory=list)
    landings: int = 0

    @property
    def fact_path(self) -> str:
        return f"{self.store.run_dir}/{FACT_TABLE}"

    @property
    def fare_path(self) -> str:
        return f"{self.store.run_dir}/{FARE_TABLE}"

    @property
    def log_path(self) -> str:
        return f"{self.store.run_dir}/merges"

    @property
    def index_path(self) -> str:
        return f"{self.store.run_dir}/file_months"

    def _record_landing(self, taxi: DataFrame, app: DataFrame) -> DataFrame:
        """Appends this landing's (service, base name, pickup month) rows to the index."""
        fresh = _file_months(taxi, app)
        fresh.write.mode("append").parquet(f"{self.index_path}/landing={self.landings}")
        self.landings += 1
        return fresh

    def fact(self) -> DataFrame:
        df = self.spark.read.parquet(self.fact_path)
        return df.select(*star.FACT_COLUMNS)

    def fares(self) -> DataFrame:
        df = self.spark.read.parquet(self.fare_path)
        return df.select("fare_grain_key", "pickup_month", "operator", "service_category", "completed_trips",
                         "observed_fare", "fare_trip_count", "paid_miles", "avg_observed_fare",
                         "fare_per_paid_mile", "avg_observed_total")

    def start(self, taxi: DataFrame, app: DataFrame) -> None:
        """Stores the initial fact (one row per trip id) and its fare mart, both by month."""
        fact = _one_per_trip(_fact_of(taxi, app, self.window))
        fact.write.mode("errorifexists").partitionBy("pickup_month").parquet(self.fact_path)
        self._record_landing(taxi, app)
        marts.fare_positioning(self.fact()).write.mode("errorifexists").partitionBy("pickup_month").parquet(
            self.fare_path)
        self._record(MergeStep(None, [], 0, []))

    def merge(self, taxi: DataFrame, app: DataFrame, month: dt.date, files: list[str]) -> MergeStep:
        """Upserts the rows of one month's files: new ids are inserted, existing ids replaced.

        Only partitions holding a new row or an older copy of a new id are rewritten. Files already
        recorded in the merge log are skipped, so merging a month again changes nothing.
        """
        merged = {f for s in self.steps for f in s.files}
        if files and all(f in merged for f in files):
            return MergeStep(month, [], 0, [])
        work = f"{self.store.run_dir}/_merge/{new_run_id()}"
        _one_per_trip(_fact_of(taxi, app, self.window)).write.parquet(f"{work}/batch")
        batch = self.spark.read.parquet(f"{work}/batch")
        current = self.fact()
        arriving = self._record_landing(taxi, app).select("service_type", "base_name").distinct()
        landed = self.spark.read.parquet(self.index_path)
        touched = sorted(set(_months(batch)) | set(_months(landed.join(arriving, ["service_type", "base_name"], "left_semi"))))
        month_set = [F.lit(m).cast("date") for m in touched]
        kept = current.where(F.col("pickup_month").isin(month_set)).join(batch.select("trip_id"), "trip_id", "left_anti")
        # A few tasks for each month, so that a merge leaves few files.
        rewritten = kept.unionByName(batch.select(*current.columns)).repartition(
            F.col("pickup_month"), F.pmod(F.xxhash64("trip_id"), F.lit(MONTH_FILES)))
        rewritten.write.partitionBy("pickup_month").parquet(f"{work}/months")
        step = MergeStep(month, files, batch.count(), touched, f"{work}/months")
        # Once it is in the log, a merge that stops here is completed by the session that resumes.
        self._record(step)
        self._publish(step)
        return step

    def _record(self, step: MergeStep) -> None:
        """Adds a merge to the stored log; the log begins with a row for the initial fact."""
        row = (step.file_month, step.files, step.rows, step.touched_months, step.rewritten)
        number = len(self.steps) + 1 if step.file_month else 0
        self.spark.createDataFrame([row], STEP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.log_path}/merge={number}")
        if step.file_month:
            self.steps.append(step)
        self.store.view(LOG_TABLE, self.log())

    def _publish(self, step: MergeStep) -> None:
        """Replaces the touched months of the fact by their rewritten rows; doing so again changes nothing."""
        if not step.touched_months:
            return
        rows = self.spark.read.schema(self.fact().schema).parquet(step.rewritten).select(*star.FACT_COLUMNS)
        # A month whose last trip moved elsewhere has no rows to overwrite it with.
        for emptied in sorted(set(step.touched_months) - set(_months(rows))):
            rows.limit(0).drop("pickup_month").write.mode("overwrite").parquet(
                f"{self.fact_path}/pickup_month={emptied.isoformat()}")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pickup_month").parquet(self.fact_path))

    @classmethod
    def resume(cls, spark: SparkSession, store: TableStore, window: Window = Window()) -> IncrementalFact:
        """Continues what another session began in the run folder of `store`.

        The last merge is published again, since that session may have stopped in the middle of it.
        """
        inc = cls(spark, store, window)
        inc.landings = spark.read.parquet(inc.index_path).agg(F.max("landing")).first()[0] + 1
        # One row for each merge.
        log = spark.read.schema(f"{STEP_SCHEMA}, merge int").parquet(inc.log_path).where("merge > 0").orderBy("merge").collect()
        inc.steps = [MergeStep(r["file_month"], r["files"], r["merged_rows"], r["touched_months"], r["rewritten"]) for r in log]
        if inc.steps:
            inc._publish(inc.steps[-1])
        return inc

    def backfill_fares(self) -> list[dt.date]:
        """Recomputes the fare mart for every month a merge touched; other months stay as stored."""
        touched = sorted({m for s in self.steps for m in s.touched_months})
        if touched:
            month_set = [F.lit(m).cast("date") for m in touched]
            fresh = marts.fare_positioning(self.fact().where(F.col("pickup_month").isin(month_set)))
            staged = f"{self.store.run_dir}/_fares/{new_run_id()}"
            fresh.write.mode("errorifexists").partitionBy("pickup_month").parquet(staged)
            (self.spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("pickup_month").parquet(self.fare_path))
        return touched

    def log(self) -> DataFrame:
        """Merged files with their month, rows and touched pickup months, as stored."""
        return (self.spark.read.schema(f"{STEP_SCHEMA}, merge int").parquet(self.log_path).where("merge > 0")
                .select("file_month", F.explode("files").alias("source_file"), "merged_rows", "touched_months"))


def run_incremental(spark: SparkSession, taxi: DataFrame, app: DataFrame, cutoff: dt.date = dt.date(2025, 7, 1),
                    window: Window = Window(), store: TableStore | None = None) -> IncrementalFact:
    """Builds the fact from files before `cutoff`, then merges each later month's files in order.

    Files whose name tells no month belong to the first part.
    """
    inc = IncrementalFact(spark, store or TableStore(spark), window)
    cut = F.lit(cutoff).cast("date")
    taxi_m, app_m = taxi.withColumn("_fm", file_month()), app.withColumn("_fm", file_month())
    first = F.col("_fm").isNull() | (F.col("_fm") < cut)
    inc.start(taxi_m.where(first).drop("_fm"), app_m.where(first).drop("_fm"))
    later = (taxi_m.where(F.col("_fm") >= cut).select("_fm", "source_file")
             .unionByName(app_m.where(F.col("_fm") >= cut).select("_fm", "source_file"))
             .groupBy("_fm").agg(F.sort_array(F.collect_set("source_file")).alias("files")).orderBy("_fm"))
    # One row per landed month after the cutoff: a short, bounded list of months and file names.
    for row in later.collect():
        month, files = row["_fm"], list(row["files"])
        # The file names reach the scan as a filter; the month worked out from them would not.
        inc.merge(taxi.where(F.col("source_file").isin(files)), app.where(F.col("source_file").isin(files)), month, files)
    return inc
