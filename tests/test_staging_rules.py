"""Boundary cases of staging, worked out by hand from the validity rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmarts.config import Window
from tripmarts.operators import conform, staging

from builders import T0, app_row, frames, taxi_row

START, END = dt.datetime(2023, 1, 1), dt.datetime(2026, 1, 1)


def kept(df):
    return sorted(r["source_row_number"] for r in df.select("source_row_number").collect())


def test_window_keeps_start_and_drops_end(spark):
    raw = frames(spark, taxi=[taxi_row(0, pickup=START), taxi_row(1, pickup=END),
                              taxi_row(2, pickup=END - dt.timedelta(microseconds=1))]).taxi
    assert kept(staging.valid_taxi_trips(staging.type_taxi_trips(raw))) == [0, 2]


def test_times_must_be_present_and_increasing(spark):
    raw = frames(spark, taxi=[taxi_row(0, dropoff=T0), taxi_row(1, dropoff=T0 - dt.timedelta(seconds=1)),
                              taxi_row(2, pickup=None), taxi_row(3)]).taxi
    rows = raw.collect()
    assert rows[2]["tpep_pickup_datetime"] is None
    assert kept(staging.valid_taxi_trips(staging.type_taxi_trips(raw))) == [3]


def test_sub_second_trip_has_zero_minutes_and_no_speed(spark):
    pickup = dt.datetime(2024, 5, 6, 8, 0, 0, 100000)
    raw = frames(spark, taxi=[taxi_row(0, pickup=pickup, dropoff=pickup + dt.timedelta(microseconds=800000))])
    staged = staging.stage_taxi_trips(raw.taxi)
    conformed = conform.trip_rates(staged).collect()[0]
    assert conformed["trip_minutes"] == 0.0
    assert conformed["speed_mph"] is None


def test_whole_second_boundaries_are_counted(spark):
    pickup = dt.datetime(2024, 5, 6, 8, 0, 0, 900000)
    raw = frames(spark, taxi=[taxi_row(0, pickup=pickup, dropoff=pickup + dt.timedelta(microseconds=200000))])
    assert staging.stage_taxi_trips(raw.taxi).collect()[0]["trip_minutes"] == pytest.approx(1 / 60)


def test_zone_and_distance_bounds(spark):
    rows = [taxi_row(0, pu=1, do=265), taxi_row(1, pu=0), taxi_row(2, do=266), taxi_row(3, pu=None),
            taxi_row(4, miles=0.0), taxi_row(5, miles=200.0), taxi_row(6, miles=-0.01), taxi_row(7, miles=200.01)]
    raw = frames(spark, taxi=rows).taxi
    assert kept(staging.valid_taxi_trips(staging.type_taxi_trips(raw))) == [0, 4, 5]


def test_negative_total_drops_taxi_but_app_keeps_its_own_total(spark):
    raw = frames(spark, taxi=[taxi_row(0, total=-1.0)], app=[app_row(0, fare=1.0, tolls=-5.0)])
    assert staging.stage_taxi_trips(raw.taxi).count() == 0
    app = staging.stage_app_trips(raw.app).collect()
    assert len(app) == 1 and app[0]["total_amount"] == -4.0


def test_unknown_and_missing_licences_take_the_fallback(spark):
    raw = frames(spark, app=[app_row(0, licence="HV0009"), app_row(1, licence=None), app_row(2, licence=" HV0003"),
                             app_row(3, licence="hv0005"), app_row(4, licence="HV0004")]).app
    got = {r["trip_id"]: r["operator"] for r in staging.stage_app_trips(raw).collect()}
    assert sorted(got.values()) == ["Other HVFHS", "Other HVFHS", "Other HVFHS", "Other HVFHS", "Via"]


def test_airport_trip_counts_for_its_pickup_zone(spark):
    raw = frames(spark, taxi=[taxi_row(0, pu=48, do=132)])
    row = conform.conformed_trips(staging.stage_taxi_trips(raw.taxi)).collect()[0]
    assert row["is_airport_trip"] is True and row["pickup_zone_id"] == 48


def test_passenger_count_rounds_half_to_even(spark):
    raw = frames(spark, taxi=[taxi_row(0, passengers=2.5), taxi_row(1, passengers=3.5), taxi_row(2, passengers=None)])
    typed = staging.type_taxi_trips(raw.taxi).orderBy("source_row_number").collect()
    assert [r["passenger_count"] for r in typed] == [2, 4, None]


def test_strict_cast_raises_instead_of_nulling(spark):
    raw = frames(spark, taxi=[taxi_row(0, passengers=1e12)]).taxi
    with pytest.raises(Exception):
        staging.type_taxi_trips(raw).collect()


def test_trip_id_uses_base_name_and_row_number(spark):
    raw = frames(spark, taxi=[taxi_row(7, source_file="/landing/a/yellow_tripdata_2024-05.parquet"),
                              taxi_row(7, source_file="/other/yellow_tripdata_2024-05.parquet")]).taxi
    ids = staging.stage_taxi_trips(raw).select("trip_id").collect()
    expected = spark.range(1).select(F.md5(F.lit("yellow|yellow_tripdata_2024-05.parquet|7"))).first()[0]
    assert ids[0][0] == ids[1][0] == expected


def test_rejection_reasons_follow_rule_order(spark):
    rows = [taxi_row(0, pickup=None), taxi_row(1, dropoff=T0), taxi_row(2, pu=0, miles=-1.0),
            taxi_row(3, miles=300.0, fare=-1.0), taxi_row(4, fare=None), taxi_row(5, total=-1.0),
            taxi_row(6, pickup=dt.datetime(2031, 1, 1)), taxi_row(7)]
    raw = frames(spark, taxi=rows).taxi
    reasons = {r["source_row_number"]: r["reason"] for r in staging.rejected_trips(raw, "yellow").collect()}
    assert reasons == {0: "missing_pickup", 1: "bad_times", 2: "bad_zone", 3: "bad_distance", 4: "bad_fare",
                       5: "bad_total", 6: "outside_window"}


def test_calendar_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pickup = dt.datetime(2024, 3, 10, 2, 30)
        raw = frames(spark, taxi=[taxi_row(0, pickup=pickup, dropoff=dt.datetime(2024, 3, 10, 3, 10))])
        row = conform.conformed_trips(staging.stage_taxi_trips(raw.taxi, Window(START, END))).collect()[0]
        assert (row["pickup_date"], row["pickup_month"], row["pickup_year"], row["pickup_day_of_week"],
                row["pickup_hour"]) == (dt.date(2024, 3, 10), dt.date(2024, 3, 1), 2024, 0, 2)
        assert row["trip_minutes"] == 40.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
