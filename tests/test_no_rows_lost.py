"""Rows that arrive late, in grown files, in nested folders or under odd names are all kept."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripmarts.operators import staging
from tripmarts.plans import incremental
from tripmarts.sources import loads, scans
from tripmarts.sources.resumable import ResumableRawLoad
from tripmarts.sources.store import TableStore
from tripmarts.streaming import ingest

from builders import APP_SCHEMA, TAXI_SCHEMA, app_row, frames, taxi_row
from test_streaming import _land


def test_a_file_with_an_old_time_is_streamed(spark, tmp_path):
    taxi_dir, app_dir = f"{tmp_path}/yellow", f"{tmp_path}/fhvhv"
    landing = ingest.Landing(taxi_dir, app_dir, spark.createDataFrame([], TAXI_SCHEMA).schema,
                             spark.createDataFrame([], APP_SCHEMA).schema)
    _land(spark, taxi_dir, [taxi_row(0)], TAXI_SCHEMA, "new")
    _land(spark, app_dir, [app_row(0)], APP_SCHEMA, "new")

    def run():
        ingest.start_trip_ingest(spark, landing, f"{tmp_path}/sink", f"{tmp_path}/checkpoint").awaitTermination()

    run()
    _land(spark, taxi_dir, [taxi_row(i) for i in range(1, 5)], TAXI_SCHEMA, "moved")
    os.utime(f"{taxi_dir}/moved.parquet", (1_500_000_000, 1_500_000_000))
    run()
    assert spark.read.parquet(f"{tmp_path}/sink").count() == 6


def test_a_batch_stopped_midway_is_replayed(spark, tmp_path):
    write = ingest._update_writer(str(tmp_path))
    counts = ingest.zone_hour_counts(staging.stage_taxi_trips(frames(spark, taxi=[taxi_row(0)]).taxi))
    write(counts, 0)
    os.remove(next(tmp_path.glob("batch_id=0/attempt=*/_SUCCESS")))
    write(counts, 0)
    write(counts, 0)
    assert ingest.current_counts(spark, str(tmp_path)).agg(F.sum("trips")).first()[0] == 1
    assert len(list(tmp_path.glob("batch_id=0/attempt=*"))) == 2


def test_a_grown_file_is_completed_and_nothing_partial_is_visible(spark, tmp_path):
    rows = [taxi_row(n, source_file=f"yellow_tripdata_2024-0{f}.parquet") for f in (1, 2) for n in range(5)]
    landed = frames(spark, taxi=rows).taxi
    load = ResumableRawLoad(spark, str(tmp_path), "yellow", files_per_batch=1)
    early = landed.where("source_row_number < 2")
    load.run(early, stop_after_batches=1)
    assert load.held() is None
    load.run(early)
    assert load.held().count() == 4
    load.run(landed, stop_after_batches=1)
    assert load.held().count() == 4
    load.run(landed)
    assert load.held().count() == load.held().select("source_file", "source_row_number").distinct().count() == 10


def test_nested_files_and_columns_of_some_files_are_read(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/landed")
    spark.range(4).withColumn("fee", F.lit(1.5)).write.parquet(f"{tmp_path}/landed/year=2024")
    for rows in (scans.parquet_row_lineage(spark, f"{tmp_path}/landed"),
                 scans.parquet_scan_by_name(spark, f"{tmp_path}/landed").rows):
        assert rows.count() == 7 and rows.where("fee is not null").count() == 4


def test_landed_files_of_differing_columns_are_loaded(spark, tmp_path):
    raw = frames(spark, taxi=[taxi_row(n) for n in range(4)], app=[app_row(n) for n in range(3)])
    for name, df in (("yellow_trips", raw.taxi), ("fhvhv_trips", raw.app), ("taxi_zones", raw.zones)):
        df.drop("source_file", "source_row_number").coalesce(1).write.parquet(f"{tmp_path}/{name}/first")
    raw.taxi.drop("source_file", "source_row_number", "Airport_fee").coalesce(1).write.parquet(f"{tmp_path}/yellow_trips/second")
    found = loads.landed_sources(spark, {n: f"{tmp_path}/{n}" for n in loads.RAW_RELATIONS})
    result = loads.load_raw_feeds(spark, found, "local", loads.utc_now(), TableStore(spark, f"{tmp_path}/store"))
    assert {r["relation"]: r["row_count"] for r in result.relations.collect()}["yellow_trips"] == 8
    assert spark.table("yellow_trips").select("source_file", "source_row_number").distinct().count() == 8
    assert staging.type_taxi_trips(spark.table("yellow_trips")).count() == 8


def test_times_in_csv_have_no_zone(spark, tmp_path):
    (tmp_path / "a.csv").write_text("at,n\n2024-03-10 02:30:00,1\n")
    row = scans.csv_scan(spark, str(tmp_path)).first()
    assert row["at"] == dt.datetime(2024, 3, 10, 2, 30) and dict(scans.csv_scan(spark, str(tmp_path)).dtypes)["at"] == "timestamp_ntz"


def test_a_corrected_trip_leaves_its_old_month_and_unnamed_files_stay(spark, tmp_path):
    june, may = dt.datetime(2024, 6, 3, 9), dt.datetime(2024, 5, 3, 9)
    first = [taxi_row(0, pickup=june, source_file="/a/yellow_tripdata_2024-06.parquet"),
             taxi_row(1, pickup=may, source_file="/a/extra.parquet")]
    corrected = taxi_row(0, pickup=may, source_file="/b/yellow_tripdata_2024-06.parquet")
    raw = frames(spark, taxi=first)
    inc = incremental.run_incremental(spark, raw.taxi, raw.app.limit(0), dt.date(2025, 7, 1),
                                      store=TableStore(spark, str(tmp_path)))
    assert inc.fact().count() == 2
    inc.merge(frames(spark, taxi=[corrected]).taxi, raw.app.limit(0), dt.date(2024, 6, 1), [corrected["source_file"]]
              if isinstance(corrected, dict) else ["/b/yellow_tripdata_2024-06.parquet"])
    assert inc.fact().count() == inc.fact().select("trip_id").distinct().count() == 2
    assert {r[0] for r in inc.fact().select("pickup_month").distinct().collect()} == {dt.date(2024, 5, 1)}
