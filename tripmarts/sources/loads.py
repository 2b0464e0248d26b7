"""Raw loads: register the landed feeds, record each load and report what has landed.

Counting jobs aggregate per source file first: the number of monthly files is small and
bounded by months times re-deliveries, so every later step runs on a handful of rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.functions import columns as C
from tripmarts.sources import scans
from tripmarts.sources.store import TableStore
from tripmarts.sources.tables import APP, TAXI, ZONES

RAW_RELATIONS = (TAXI, APP, ZONES)
SAMPLE_FILE_COUNT = 3
FILE_MONTH_PATTERN = r"_tripdata_(\d{4}-\d{2})\.parquet$"
SERVICE_FEEDS = {config.TAXI_SERVICE_TYPE: TAXI, config.APP_SERVICE_TYPE: APP}


def check_mode(mode: str) -> str:
    if mode not in config.LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {config.LOAD_MODES}")
    return mode


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def file_month(source_file: str = "source_file") -> F.Column:
    """First day of the month named in a monthly file's base name."""
    text = F.regexp_extract(C.base_name(source_file), FILE_MONTH_PATTERN, 1)
    return F.when(text != "", F.to_date(F.concat(text, F.lit("-01"))))


def distinct_source_files(taxi: DataFrame, app: DataFrame) -> DataFrame:
    files = taxi.select("source_file").unionByName(app.select("source_file"))
    return files.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def source_file_count(taxi: DataFrame, app: DataFrame, mode: str) -> DataFrame:
    """One row: files read by a load, the zone lookup counted as one file."""
    if mode == "sample":
        return taxi.sparkSession.range(1).select(F.lit(SAMPLE_FILE_COUNT).alias("source_file_count"))
    return distinct_source_files(taxi, app).agg(
        (F.count(F.lit(1)) + F.lit(1)).cast("int").alias("source_file_count"))


def load_record(taxi: DataFrame, app: DataFrame, mode: str, loaded_at: dt.datetime) -> DataFrame:
    """The typed one-row load record: mode, zone-less UTC load time, files read."""
    check_mode(mode)
    return source_file_count(taxi, app, mode).select(
        F.lit(mode).alias("data_mode"), C.ntz_literal(loaded_at).alias("loaded_at_utc"), "source_file_count")


def source_row_counts(taxi: DataFrame, app: DataFrame, zones: DataFrame, mode: str = "local") -> DataFrame:
    """Rows of each raw relation, every row counted, with the mode and the files read."""
    # Names of monthly files: a short list for each feed.
    names = F.collect_set(F.coalesce("source_file", F.lit("")))
    counts = [df.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"), names.alias("files"))
              .select(F.lit(name).alias("relation"), "row_count", "files") for name, df in ((TAXI, taxi), (APP, app))]
    counts.append(zones.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(ZONES).alias("relation"), "row_count", F.array().cast("array<string>").alias("files")))
    files = F.size(F.array_distinct(F.flatten(F.collect_list("files").over(Window.partitionBy()))))
    return reduce(DataFrame.unionByName, counts).select(
        "relation", "row_count", F.lit(mode).alias("data_mode"), (files + 1).cast("int").alias("source_file_count"))


def landed_sources(spark: SparkSession, paths: dict[str, str], mode: str = "local", columns: dict[str, tuple[str, ...]] | None = None
                   ) -> dict[str, DataFrame]:
    """The raw relations as they lie in landed files, by relation: trips in Parquet for 'local', in CSV for 'sample'.

    Each path is a file, a folder or a glob, and files lie at any depth below it; a path without files is
    an error. Monthly files may differ in their columns, which match by name whatever its case. `columns`
    names those a relation must have: one that no file has is NULL in all rows. The trip feeds get the
    file and the position of every row; the zone lookup is CSV or Parquet in either mode.
    """
    check_mode(mode)
    found = {}
    for name in RAW_RELATIONS:
        as_text = mode == "sample" if name != ZONES else all(f.lower().endswith(".csv") for f in scans.matched_paths(spark, paths[name]))
        rows = (scans.csv_scan if as_text else scans.parquet_row_lineage)(spark, paths[name])
        present = {c.lower(): c for c in rows.columns}
        wanted = (columns or {}).get(name, ())
        rows = rows.withColumnsRenamed({present[c.lower()]: c for c in wanted if c.lower() in present})
        found[name] = rows.withColumns({c: F.lit(None) for c in wanted if c.lower() not in present})
    return found | {ZONES: found[ZONES].drop("source_file", "source_row_number")}


@dataclass
class LoadResult:
    relations: DataFrame
    record: DataFrame


def load_raw_feeds(spark: SparkSession, sources: dict[str, DataFrame], mode: str, loaded_at: dt.datetime,
                   store: TableStore) -> LoadResult:
    """Replaces the raw relations wholesale and writes the one-row load record.

    Every source is resolved and every new copy written before any catalog name changes, so a
    missing source or a failed write leaves the previous relations in place. 'local' mode
    registers views over the landed files (no copy); 'sample' mode stores table copies.
    """
    check_mode(mode)
    missing = [n for n in RAW_RELATIONS if n not in sources]
    if missing:
        raise FileNotFoundError(f"missing raw sources: {missing}")
    written = {}
    if mode == "sample":
        for name in RAW_RELATIONS:
            written[name] = store.write(f"raw_{name}", sources[name])
    record = load_record(sources[TAXI], sources[APP], mode, loaded_at)
    record_path = store.write("pipeline_metadata", record)
    held = {}
    for name in RAW_RELATIONS:
        held[name] = (store.register(name, written[name]) if name in written else store.view(name, sources[name]))
    stored_record = store.register("pipeline_metadata", record_path)
    relations = reduce(lambda a, b: a.unionByName(b), [
        held[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("relation"), "row_count",
                                                                 F.lit(mode).alias("data_mode"))
        for n in RAW_RELATIONS])
    return LoadResult(relations, stored_record)


def source_coverage(taxi: DataFrame, app: DataFrame, services=(config.TAXI_SERVICE_TYPE, config.APP_SERVICE_TYPE),
                    first_month: str = "2023-01", last_month: str = "2026-01") -> DataFrame:
    """Raw rows per service and month of an inclusive range, by the month in each file's name."""
    unknown = [s for s in services if s not in SERVICE_FEEDS]
    if unknown:
        raise ValueError(f"unknown services: {unknown}")
    feeds = {config.TAXI_SERVICE_TYPE: taxi, config.APP_SERVICE_TYPE: app}
    landed = reduce(lambda a, b: a.unionByName(b), [
        feeds[s].groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(s).alias("service_type"), file_month().alias("month"), "rows") for s in services])
    landed = landed.groupBy("service_type", "month").agg(F.sum("rows").alias("raw_rows"))
    spark = taxi.sparkSession
    grid = (spark.createDataFrame([(s,) for s in services], "service_type string")
            .select("service_type", F.explode(F.sequence(C.date_literal(f"{first_month}-01"),
                                                         C.date_literal(f"{last_month}-01"),
                                                         F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return (grid.join(landed, ["service_type", "month"], "left")
            .select("service_type", "month", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"))
            .withColumn("status", F.when(F.col("raw_rows") > 0, "present").otherwise("missing")))


def month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def source_freshness(landed: DataFrame, as_of_month: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Per service: latest data month and landing, files landed, whole months behind as_of."""
    as_of = C.date_literal(as_of_month.replace(day=1))
    return (landed.groupBy("service_type")
            .agg(F.max("data_month").alias("last_data_month"), F.max("landed_at").alias("last_landed_at"),
                 F.count(F.lit(1)).alias("files_landed"))
            .withColumn("months_behind", (month_index(as_of) - month_index(F.col("last_data_month"))).cast("int")))


def late_row_profile(taxi: DataFrame, app: DataFrame, window: config.Window = config.Window()) -> DataFrame:
    """Per feed and file month: rows picked up before, inside or after the file's month."""
    def profile(df: DataFrame, feed: str, pickup: str) -> DataFrame:
        month = file_month()
        p = F.col(pickup)
        start = month.cast("timestamp_ntz")
        nxt = F.add_months(month, 1).cast("timestamp_ntz")
        inside = (p >= C.ntz_literal(window.start)) & (p < C.ntz_literal(window.end))
        return df.groupBy(F.lit(feed).alias("feed"), month.alias("file_month")).agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(p < start).alias("earlier_rows"),
            F.count_if((p >= start) & (p < nxt)).alias("in_month_rows"),
            F.count_if(p >= nxt).alias("later_rows"),
            F.count_if(p.isNull()).alias("null_pickup_rows"),
            F.count_if(p.isNotNull() & ~inside).alias("outside_window_rows"))
    return profile(taxi, config.TAXI_SERVICE_TYPE, "tpep_pickup_datetime").unionByName(
        profile(app, config.APP_SERVICE_TYPE, "pickup_datetime"))
