"""Deliveries of monthly files, drift between months, and files of a landing folder; all rows are made up."""

import datetime as dt

import pytest

from tripmarts.plans import build, jobs
from tripmarts.plans.warehouse import stored_marts
from tripmarts.sources import deliveries, loads, scans
from tripmarts.sources.store import TableStore

from builders import app_row, frames, taxi_row, zones_rows

LANDED = "service_type string, file_path string, landed_at timestamp_ntz"
MAY, JUNE = "yellow_tripdata_2024-05.parquet", "yellow_tripdata_2024-06.parquet"


def test_the_latest_delivery_with_rows_is_held_once(spark):
    taxi = [taxi_row(n, source_file=f"/{d}/{MAY}") for d in "abc" for n in (0, 1, 1)] + [taxi_row(0, source_file=f"/{d}/{JUNE}") for d in "ab"]
    raw = frames(spark, taxi=taxi, app=[app_row(0, source_file="/a/" + MAY)])
    listed = spark.createDataFrame([("yellow", f"/a/{MAY}", dt.datetime(2024, 6, 1)), ("yellow", f"/b/{MAY}", dt.datetime(2024, 6, 3)),
                                    ("yellow", f"/b/{MAY}", dt.datetime(2024, 5, 3)), ("yellow", f"/z/{MAY}", dt.datetime(2024, 6, 9)),
                                    ("fhvhv", "x", dt.datetime(2024, 6, 9))], LANDED)
    feeds = deliveries.by_service(raw.taxi, raw.app)
    accounts = deliveries.deliveries(feeds, listed)
    got = {(r["service_type"], r["path"]): (r["raw_rows"], r["status"], r["held_rows"]) for r in accounts.collect()}
    assert got == {("yellow", f"/a/{MAY}"): (3, "superseded", 0), ("yellow", f"/b/{MAY}"): (3, "current", 2), ("yellow", f"/c/{MAY}"): (3, "superseded", 0),
                   ("yellow", f"/z/{MAY}"): (0, "no_rows", 0), ("yellow", f"/a/{JUNE}"): (1, "superseded", 0), ("yellow", f"/b/{JUNE}"): (1, "current", 1),
                   ("fhvhv", f"/a/{MAY}"): (1, "current", 1), ("fhvhv", "x"): (0, "no_rows", 0)}
    assert deliveries.held_rows(raw.taxi, "yellow", accounts).count() == 3


def test_held_rows_have_no_trip_id_twice(spark, sf0001):
    store = TableStore(spark)
    accounts = jobs.resolve_redeliveries(spark, sf0001, store)
    for service, name in loads.SERVICE_FEEDS.items():
        held = spark.table(f"held_{name}")
        assert held.columns == spark.read.parquet(f"{sf0001}/{name}.parquet").columns
        ids = held.selectExpr("substring_index(source_file, '/', -1) as name", "source_row_number")
        assert ids.distinct().count() == ids.count() == accounts.where(f"service_type = '{service}'").agg({"held_rows": "sum"}).first()[0]


def test_codes_are_new_once(spark):
    rows = [taxi_row(0, pu=7, source_file=MAY), taxi_row(1, pu=99, source_file=JUNE), taxi_row(2, pu=7, passengers=None, source_file=JUNE),
            taxi_row(3, pu=99, do=100, source_file="yellow_tripdata_2024-07.parquet")]
    found = {(r["file_month"].month, r["column_name"]): (r["raw_rows"], r["filled_rows"], r["new_codes"]) for r in deliveries.source_drift(
        {"yellow": frames(spark, taxi=rows).taxi}).collect()}
    assert len(found) == 3 * 19
    assert found[5, "PULocationID"] == (1, 1, None) and found[6, "PULocationID"] == (2, 2, ["99"]) and found[7, "PULocationID"] == (1, 1, [])
    assert found[7, "DOLocationID"] == (1, 1, ["100"]) and found[6, "RatecodeID"] == (2, 2, []) and found[6, "passenger_count"] == (2, 1, None)


def write_landing(spark, root, renamed):
    """Made-up monthly files, one in a nested folder under other column names; the lookup is CSV."""
    raw = frames(spark, taxi=[taxi_row(n) for n in range(3)], app=[app_row(n) for n in range(2)])
    lineage = ["source_file", "source_row_number"]
    taxi, app = raw.taxi.drop(*lineage).coalesce(1), raw.app.drop(*lineage).coalesce(1)
    taxi.write.parquet(f"{root}/yellow/{MAY}")
    taxi.withColumnsRenamed(renamed).drop("tip_amount").write.parquet(f"{root}/yellow/late/deeper/{JUNE}")
    app.drop("sales_tax").write.parquet(f"{root}/fhvhv")
    spark.createDataFrame(zones_rows(), "LocationID int, Borough string, Zone string, service_zone string").coalesce(1).write.csv(f"{root}/zones", header=True)
    return {"yellow_trips": f"{root}/yellow", "fhvhv_trips": f"{root}/fhvhv", "taxi_zones": f"{root}/zones"}


def test_files_of_differing_columns_reach_the_marts(spark, tmp_path):
    paths = write_landing(spark, tmp_path, {"PULocationID": "pulocationid", "Airport_fee": "airport_fee"})
    result = build.warehouse_from_files(spark, paths, store=TableStore(spark, f"{tmp_path}/store"))
    fact = result.warehouse["fct_trips"]
    assert fact.count() == 8 and fact.select("trip_id").distinct().count() == 8
    assert spark.table("pipeline_metadata").first()["source_file_count"] == 4
    assert fact.where("service_type = 'fhvhv' and total_amount = 10").count() == 2
    later = stored_marts(spark.newSession(), f"{tmp_path}/store")
    assert later["fare_positioning"].agg({"completed_trips": "sum"}).first()[0] == 8


def test_a_feed_without_files_is_an_error(spark, tmp_path):
    paths = write_landing(spark, tmp_path, {})
    (tmp_path / "none").mkdir()
    with pytest.raises(FileNotFoundError):
        build.warehouse_from_files(spark, paths | {"fhvhv_trips": f"{tmp_path}/none"}, store=TableStore(spark, f"{tmp_path}/store"))


def test_csv_types_can_be_named_and_headers_must_agree(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,m\n1,2\n")
    assert scans.csv_scan(spark, str(tmp_path), types={"m": "bigint"}).dtypes[:2] == [("n", "int"), ("m", "bigint")]
    with pytest.raises(ValueError):
        scans.csv_scan(spark, str(tmp_path), types={"other": "int"})
    (tmp_path / "b.csv").write_text("m,n\n1,2\n")
    with pytest.raises(Exception):
        scans.csv_scan(spark, str(tmp_path)).collect()


def test_later_sessions_answer_dashboard_states_without_trips(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = jobs.serve_dashboard_states(spark, sf0001, store=store)
    later = jobs.serve_dashboard_states(spark.newSession(), "/no/such/folder", marts=stored_marts(spark.newSession(), str(tmp_path)))
    assert sorted(map(str, first.collect())) == sorted(map(str, later.collect()))
