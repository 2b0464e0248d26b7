"""A raw load stopped any number of times, then resumed, holds every source row exactly once."""

from pyspark.sql import functions as F

from tripmarts.sources.resumable import ResumableRawLoad, restart_summary

from builders import frames, taxi_row


def _landed(spark):
    rows = []
    for f in range(5):
        name = f"/landing/yellow/yellow_tripdata_2024-0{f + 1}.parquet"
        for n in range(4):
            rows.append(taxi_row(n, source_file=name))
        rows.append(taxi_row(0, source_file=name))  # an exact repeat left by a restarted append
    rows.append(taxi_row(1, source_file="/redelivered/yellow_tripdata_2024-01.parquet"))
    return frames(spark, taxi=rows).taxi


def test_stops_and_leftovers_do_not_change_what_is_held(spark, tmp_path):
    landed = _landed(spark)
    load = ResumableRawLoad(spark, str(tmp_path), "yellow", files_per_batch=2)
    for _ in range(2):
        load.run(landed, stop_after_batches=1)
    # An interrupted batch: files written without the commit marker.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        landed.limit(3).write.parquet(f"{load.folder}/batch=interrupted")
    finally:
        conf.set(key, "true")
    load.run(landed)
    assert load.run(landed) == 0
    held = load.held()
    assert held.count() == held.select("source_file", "source_row_number").distinct().count() == 21
    assert held.select("source_file").distinct().count() == 6
    summary = {r["feed"]: (r["landed_rows"], r["held_rows"], r["repeats_removed"])
               for r in restart_summary({"yellow": landed}, {"yellow": load}).collect()}
    assert summary == {"yellow": (26, 21, 5)}
    assert held.where(F.col("source_file").contains("redelivered")).count() == 1
