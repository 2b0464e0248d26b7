"""Monthly releases and comparison of builds; all rows are made up."""

import datetime as dt

import pytest

from tripmarts.operators import marts
from tripmarts.operators.comparison import MART_KEYS, compare_builds
from tripmarts.plans import jobs
from tripmarts.plans.releases import BLOCKED, COMPLETE, Releases, monthly_releases
from tripmarts.plans.warehouse import STORED_TABLES, TripWarehouse
from tripmarts.sources import deliveries
from tripmarts.sources.store import TableStore

from builders import app_row, frames, taxi_row

JUNE, JULY, AUGUST = (dt.date(2025, m, 1) for m in (6, 7, 8))


def landed(spark):
    """Three months of files: one delivered twice, late trips in later files, an app file in July only."""
    name = "/{}/yellow_tripdata_2025-{:02}.parquet".format
    at = {m: dt.datetime(2025, m, 6, 8) for m in (5, 6, 7, 8)}
    taxi = [taxi_row(n, pickup=at[m], fare=10.0 + n, source_file=name("a", m)) for m in (5, 6, 7, 8) for n in range(m)]
    taxi += [taxi_row(n, pickup=at[6], fare=50.0, source_file=name("b", 6)) for n in (0, 0, 1)]
    taxi += [taxi_row(20 + n, pickup=at[5], source_file=name("a", 8)) for n in range(3)]
    app = [app_row(n, pickup=at[7], source_file="/a/fhvhv_tripdata_2025-07.parquet") for n in range(4)]
    raw = frames(spark, taxi=taxi, app=app)
    listed = spark.createDataFrame([("yellow", name("b", 6), dt.datetime(2025, 9, 1))], "service_type string, file_path string, landed_at timestamp_ntz")
    feeds = deliveries.by_service(raw.taxi, raw.app)
    return raw, feeds, deliveries.deliveries(feeds, listed)


def test_releases_equal_full_builds_and_can_be_restored(spark, tmp_path):
    raw, feeds, accounts = landed(spark)
    store = TableStore(spark, str(tmp_path), "monthly")
    releases = monthly_releases(spark, feeds, raw.zones, accounts, JUNE, store=store)
    held = {service: deliveries.held_rows(rows, service, accounts) for service, rows in feeds.items()}
    for month in (JUNE, JULY, AUGUST):
        releases.restore(month)
        upto = f"to_date(concat(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})[.]parquet', 1), '-01')) <= '{month}'"
        wh = TripWarehouse(type(raw)(held["yellow"].where(upto), held["fhvhv"].where(upto), raw.zones))
        shown = releases.current()
        assert set(shown) == set(STORED_TABLES)
        assert compare_builds({m: wh.relation(m) for m in MART_KEYS}, shown).count() == 0
        for name in ("dim_date", "dim_service", "dim_zone"):
            assert shown[name].exceptAll(wh.relation(name)).count() == wh.relation(name).exceptAll(shown[name]).count() == 0

    history = releases.fare_history().collect()
    assert len(history) == 2 + 4 + 5
    added = {(r["release_month"].month, r["pickup_month"].month, r["operator"]): r["trips_added"] for r in history}
    assert added[6, 5, "Yellow Taxi"] is None and added[7, 5, "Yellow Taxi"] == 0 and added[8, 5, "Yellow Taxi"] == 3
    assert added[7, 7, "Uber"] == 4 and added[8, 8, "Yellow Taxi"] == 8

    again = monthly_releases(spark, feeds, raw.zones, accounts, JUNE, store=TableStore(spark, str(tmp_path), "monthly"))
    assert sorted(map(str, again.fare_history().collect())) == sorted(map(str, history)) and len(again.log()) == 6
    with pytest.raises(ValueError):
        again.restore(dt.date(2025, 9, 1))


def test_a_blocked_release_is_not_shown_and_its_trips_come_with_the_next(spark, tmp_path):
    releases = Releases(spark, TableStore(spark, str(tmp_path)))
    raw = frames(spark, taxi=[taxi_row(0), taxi_row(1)])
    provenance = spark.createDataFrame([("local",)], "source_mode string")
    with pytest.raises(FileNotFoundError):
        releases.current()
    assert releases.fare_history().count() == 0
    assert releases.make(JUNE, raw, provenance) == COMPLETE
    assert releases.make(JULY, frames(spark, app=[app_row(0)]), provenance.limit(0)) == BLOCKED
    assert releases.current()["fare_positioning"].agg({"completed_trips": "sum"}).first()[0] == 2
    assert releases.make(AUGUST, frames(spark, app=[app_row(1)]), provenance) == COMPLETE
    assert releases.current()["fare_positioning"].agg({"completed_trips": "sum"}).first()[0] == 4
    with pytest.raises(ValueError):
        releases.make(JULY, raw, provenance)


def test_changed_figures_are_listed_once(spark):
    def build(*rows):
        return {m: TripWarehouse(frames(spark, taxi=rows)).relation(m) for m in MART_KEYS}
    old, new = build(taxi_row(0, pu=265), taxi_row(1)), build(taxi_row(0, pu=265, fare=12.0), taxi_row(1), taxi_row(2, pu=10))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in compare_builds(old, new).collect()}
    assert found["market_overview", "2024-05-01||Yellow Taxi", "observed_fare"] == (10.0, 12.0)
    assert found["fare_positioning", "2024-05-01|Yellow Taxi", "completed_trips"] == (2.0, 3.0)
    assert found["zone_opportunity", "10", "completed_trips"] == (None, 1.0)
    assert ("zone_opportunity", "10", "prior_year_completed_trips") not in found
    assert ("market_overview", "2024-05-01||Yellow Taxi", "completed_trips") not in found
    swapped = compare_builds(new, old).collect()
    assert {tuple(r)[:3]: (r["new_value"], r["old_value"]) for r in swapped} == found and len(swapped) == len(found)
    assert compare_builds(old, old).count() == 0


def test_repeated_deliveries_change_trip_counts(spark, sf0001):
    """The change in trips of each month and operator equals that between the plain fare marts."""
    got = {r["row_key"]: (r["old_value"], r["new_value"]) for r in jobs.compare_builds(spark, sf0001).where(
        "mart = 'fare_positioning' and measure = 'completed_trips'").collect()}
    store = TableStore(spark)
    jobs.resolve_redeliveries(spark, sf0001, store)
    raw = jobs.warehouse(spark, sf0001)
    held = TripWarehouse(type(raw.sources)(spark.table("held_yellow_trips"), spark.table("held_fhvhv_trips"), raw.sources.zones))
    old, new = ({f"{r['pickup_month']}|{r['operator']}": r["completed_trips"] for r in marts.fare_positioning(wh.fact).collect()} for wh in (raw, held))
    assert got == {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
