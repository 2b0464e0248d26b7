"""The refresh runs load, build and export in order and stops at the first failing stage."""

import datetime as dt

from tripmarts.plans import build as build_plan
from tripmarts.plans import jobs
from tripmarts.sources.store import TableStore

from builders import app_row, frames, taxi_row

LOADS = "load_id bigint, data_mode string, loaded_at_utc timestamp_ntz, source_file_count int, raw_row_count bigint"


def _sources(spark, zones):
    raw = frames(spark, taxi=[taxi_row(i, pu=48, do=132) for i in range(3)],
                 app=[app_row(i, pu=79, licence=lic) for i, lic in enumerate(["HV0003", "HV0005", "HV0002"])],
                 zones=zones)
    return {"yellow_trips": raw.taxi, "fhvhv_trips": raw.app, "taxi_zones": raw.zones}


def _log(result):
    return [(s.stage, s.status, s.failed_checks) for s in result.stages]


def test_clean_inputs_publish_all_six_datasets(spark):
    zones = [(i, "Northmoor", f"Zone {i}", "Core Zone") for i in (1, 48, 79, 132, 138)]
    loads = spark.createDataFrame([(1, "local", dt.datetime(2025, 1, 1, 6), 3, 6)], LOADS)
    store = TableStore(spark)
    result = build_plan.end_to_end_refresh(spark, _sources(spark, zones), loads, mode="local",
                                           loaded_at=dt.datetime(2025, 1, 2, 3, 4, 5), store=store)
    manifest = {r["dataset"]: (r["schema_version"], r["row_count"]) for r in result.manifest.collect()}
    assert manifest["summary"] == ("1.0.0", 1) and manifest["metadata"] == ("1.0.0", 1)
    assert set(manifest) == {"summary", "market", "zones", "fares", "hourly", "metadata"}
    assert result.passed and _log(result) == [("load_raw_feeds", "passed", None), ("build_warehouse", "passed", 0), ("export_dashboard", "passed", None)]
    assert {r["stage"]: r["status"] for r in spark.table("refresh_log").collect()} == dict.fromkeys([s.stage for s in result.stages], "passed")


def test_failing_check_stops_before_export(spark):
    zones = [(i, None if i == 48 else "Northmoor", f"Zone {i}", "Core Zone") for i in (1, 48, 79, 132, 138)]
    loads = spark.createDataFrame([(1, "local", dt.datetime(2025, 1, 1, 6), 3, 6)], LOADS)
    result = build_plan.end_to_end_refresh(spark, _sources(spark, zones), loads, mode="local", store=TableStore(spark))
    failed = spark.table("quality_report").where("status = 'fail'").count()
    assert failed > 0 and result.manifest is None
    assert _log(result) == [("load_raw_feeds", "passed", None), ("build_warehouse", "failed", failed), ("export_dashboard", "not_run", None)]


def test_unknown_mode_fails_the_load_stage(spark):
    zones = [(i, "Northmoor", f"Zone {i}", "Core Zone") for i in (1, 48, 79, 132, 138)]
    loads = spark.createDataFrame([], LOADS)
    result = build_plan.end_to_end_refresh(spark, _sources(spark, zones), loads, mode="nightly", store=TableStore(spark))
    assert _log(result) == [("load_raw_feeds", "failed", None), ("build_warehouse", "not_run", None), ("export_dashboard", "not_run", None)]


def test_tables_with_a_complete_lookup_pass_every_stage(spark, sf0001):
    raw = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("yellow_trips", "fhvhv_trips", "load_runs")}
    raw["taxi_zones"] = spark.createDataFrame([(i, "Northmoor", f"Zone {i}", "Core Zone") for i in range(1, 266)],
                                              "LocationID int, Borough string, Zone string, service_zone string")
    result = build_plan.end_to_end_refresh(spark, raw, raw["load_runs"], mode="local")
    assert result.passed, [s.message for s in result.stages]
    assert result.manifest.count() == 6


def test_the_job_returns_three_stages_on_tables_that_fail_a_check(spark, sf0001):
    log = jobs.end_to_end_refresh(spark, sf0001)
    rows = log.collect()
    assert log.columns == ["step", "stage", "status", "failed_checks"] and [r["step"] for r in rows] == [1, 2, 3]
    assert [r["status"] for r in rows] == ["passed", "failed", "not_run"] and rows[1]["failed_checks"] > 0
