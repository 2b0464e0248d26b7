"""Raw loads replace relations wholesale and record the load; landing reports handle edges."""

import datetime as dt

import pytest

from tripmarts.sources import loads
from tripmarts.sources.store import TableStore, relation_kind

from builders import app_row, frames, taxi_row

CLOCK = dt.datetime(2025, 3, 1, 4, 5, 6, 789000)


def _sources(spark):
    raw = frames(spark, taxi=[taxi_row(0), taxi_row(0), taxi_row(1, source_file="/x/yellow_tripdata_2024-06.parquet")],
                 app=[app_row(0), app_row(1, source_file="fhvhv_tripdata_2023-02.parquet")])
    return {"yellow_trips": raw.taxi, "fhvhv_trips": raw.app, "taxi_zones": raw.zones}


def test_load_replaces_tables_and_views_and_records_the_load(spark):
    spark.range(1).createOrReplaceTempView("yellow_trips")
    store = TableStore(spark)
    store.store("fhvhv_trips", spark.range(2))
    result = loads.load_raw_feeds(spark, _sources(spark), "sample", CLOCK, store)
    counts = {r["relation"]: r["row_count"] for r in result.relations.collect()}
    assert counts == {"yellow_trips": 3, "fhvhv_trips": 2, "taxi_zones": 9}
    assert relation_kind(spark, "yellow_trips") == "table"
    record = result.record.collect()[0]
    assert (record["data_mode"], record["loaded_at_utc"], record["source_file_count"]) == ("sample", CLOCK, 3)
    local = loads.load_raw_feeds(spark, _sources(spark), "local", CLOCK, TableStore(spark))
    assert local.record.collect()[0]["source_file_count"] == 5  # four trip files and the lookup
    assert relation_kind(spark, "yellow_trips") == "view"


def test_bad_mode_or_missing_source_leaves_relations_alone(spark):
    store = TableStore(spark)
    loads.load_raw_feeds(spark, _sources(spark), "local", CLOCK, store)
    before = spark.table("yellow_trips").count()
    with pytest.raises(ValueError):
        loads.load_raw_feeds(spark, _sources(spark), "nightly", CLOCK, store)
    partial = _sources(spark)
    del partial["taxi_zones"]
    with pytest.raises(FileNotFoundError):
        loads.load_raw_feeds(spark, partial, "local", CLOCK, store)
    assert spark.table("yellow_trips").count() == before


def test_coverage_and_freshness_edges(spark):
    s = _sources(spark)
    coverage = {(r["service_type"], r["month"]): (r["raw_rows"], r["status"])
                for r in loads.source_coverage(s["yellow_trips"], s["fhvhv_trips"], ("yellow", "fhvhv"),
                                               "2023-01", "2024-06").collect()}
    assert coverage[("yellow", dt.date(2024, 5, 1))] == (2, "present")
    assert coverage[("yellow", dt.date(2024, 6, 1))] == (1, "present")
    assert coverage[("fhvhv", dt.date(2023, 3, 1))] == (0, "missing")
    assert len(coverage) == 2 * 18
    with pytest.raises(ValueError):
        loads.source_coverage(s["yellow_trips"], s["fhvhv_trips"], ("green",))
    landed = spark.createDataFrame(
        [(1, "yellow", "a", "a", dt.date(2026, 5, 1), dt.datetime(2026, 5, 2), None)],
        "file_id bigint, service_type string, file_name string, file_path string, data_month date, "
        "landed_at timestamp_ntz, file_bytes bigint")
    assert loads.source_freshness(landed, dt.date(2026, 3, 1)).collect()[0]["months_behind"] == -2
