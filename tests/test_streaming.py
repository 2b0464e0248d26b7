"""Streaming ingest and running counts equal the batch results over the same files, across a
restart from the checkpoint and a rerun with nothing new."""

import datetime as dt

from tripmarts.operators import staging
from tripmarts.streaming import ingest

from builders import APP_SCHEMA, TAXI_SCHEMA, app_row, taxi_row


def _land(spark, folder, rows, schema, name):
    """Writes one Parquet file and moves it into the landing folder whole, as an arrival."""
    staged = f"{folder}_writing/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = [st.getPath() for st in fs.listStatus(Path(staged)) if st.getPath().getName().startswith("part-")][0]
    fs.mkdirs(Path(folder))
    fs.rename(part, Path(f"{folder}/{name}.parquet"))


def test_ingest_and_counts_survive_restarts(spark, tmp_path):
    root = str(tmp_path)
    taxi_dir, app_dir = f"{root}/landing/yellow", f"{root}/landing/fhvhv"
    t0 = dt.datetime(2024, 5, 6, 8, 15)
    first_taxi = [taxi_row(i, pickup=t0 + dt.timedelta(minutes=7 * i)) for i in range(4)] + [taxi_row(9, fare=-1.0)]
    first_app = [app_row(i, pickup=t0 + dt.timedelta(hours=i)) for i in range(3)]
    late_taxi = [taxi_row(i, pickup=t0 - dt.timedelta(days=30), source_file="yellow_tripdata_2024-06.parquet")
                 for i in range(2)]
    _land(spark, taxi_dir, first_taxi, TAXI_SCHEMA, "a")
    _land(spark, app_dir, first_app, APP_SCHEMA, "a")
    taxi_schema = spark.createDataFrame([], TAXI_SCHEMA).schema
    app_schema = spark.createDataFrame([], APP_SCHEMA).schema
    landing = ingest.Landing(taxi_dir, app_dir, taxi_schema, app_schema)

    def run_both():
        ingest.start_trip_ingest(spark, landing, f"{root}/sink", f"{root}/ckpt_ingest").awaitTermination()
        ingest.start_zone_hour_counts(spark, landing, f"{root}/updates", f"{root}/ckpt_counts").awaitTermination()

    run_both()
    _land(spark, taxi_dir, late_taxi, TAXI_SCHEMA, "b")  # late rows: pickups a month before the file
    run_both()
    run_both()
    everything = spark.createDataFrame(first_taxi + late_taxi, TAXI_SCHEMA)
    batch = staging.stage_taxi_trips(everything).unionByName(
        staging.stage_app_trips(spark.createDataFrame(first_app, APP_SCHEMA)))
    streamed = spark.read.parquet(f"{root}/sink")
    assert streamed.count() == batch.count() == 9
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    counts = ingest.current_counts(spark, f"{root}/updates")
    expected = ingest.zone_hour_counts(batch)
    assert counts.exceptAll(expected.select(*counts.columns)).count() == 0
    assert expected.select(*counts.columns).exceptAll(counts).count() == 0


def test_partitions_of_the_running_counts_do_not_grow_with_the_session(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, f"{root}/yellow", [taxi_row(1)], TAXI_SCHEMA, "a")
    _land(spark, f"{root}/fhvhv", [app_row(1)], APP_SCHEMA, "a")
    landing = ingest.Landing(f"{root}/yellow", f"{root}/fhvhv", spark.createDataFrame([], TAXI_SCHEMA).schema,
                             spark.createDataFrame([], APP_SCHEMA).schema)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = ingest.start_zone_hour_counts(spark, landing, f"{root}/updates", f"{root}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numShufflePartitions"] == ingest.STATE_PARTITIONS
    assert ingest.current_counts(spark, f"{root}/updates").selectExpr("sum(trips)").first()[0] == 2


def test_hours_are_those_of_the_wall_clock(spark):
    """02:30 does not exist in New York on this day, but it does in the trips."""
    import datetime as dt
    from tripmarts.streaming.ingest import zone_hour_counts
    at = dt.datetime(2024, 3, 10, 2, 30)
    staged = spark.createDataFrame([(1, at, 5.0)], "pickup_zone_id int, pickup_at timestamp_ntz, fare_amount double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert zone_hour_counts(staged).first()["hour_start"] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
