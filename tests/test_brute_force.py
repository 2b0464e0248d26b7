"""Operators checked against plain-Python versions on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tripmarts.functions import columns as C
from tripmarts.operators import scoring

EPOCH_RANGE = dict(min_value=dt.datetime(2022, 12, 31, 20), max_value=dt.datetime(2026, 1, 1, 4))
ZONE_YEAR = "zone_id int, pickup_year int, completed_trips bigint, observed_fare double, " \
            "fare_trip_count bigint, airport_trips bigint"


@settings(max_examples=8, deadline=None)
@given(pairs=st.lists(st.tuples(st.datetimes(**EPOCH_RANGE), st.datetimes(**EPOCH_RANGE)), min_size=1, max_size=40),
       zone=st.sampled_from(["UTC", "America/New_York", "Asia/Kolkata", "Europe/London"]))
def test_trip_minutes_count_whole_second_boundaries(spark, pairs, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                   "i int, pickup timestamp_ntz, dropoff timestamp_ntz")
        got = {r["i"]: r["m"] for r in df.select("i", C.trip_minutes("pickup", "dropoff").alias("m")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for i, (a, b) in enumerate(pairs):
        expected = (b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds() / 60
        assert got[i] == expected


def _components(values):
    """100 x (population values strictly smaller) / (n - 1), NULLs placed after every value."""
    n = len(values)
    out = []
    for v in values:
        if n == 1:
            out.append(0.0)
            continue
        below = sum(1 for w in values if w is not None and (v is None or w < v))
        out.append(100.0 * below / (n - 1))
    return out


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(1, 6), st.integers(0, 3), st.integers(0, 4)), min_size=1, max_size=25,
                     unique_by=lambda r: r[0] * 10 + r[1]))
def test_percentile_components_match_brute_force(spark, rows):
    data = []
    for zone, year_offset, trips in rows:
        trips = trips + 1
        fare_n = 0 if zone == 6 else trips
        data.append((zone, 2020 + year_offset, trips, float(trips * zone) if fare_n else None, fare_n, trips % 2))
    zone_year = spark.createDataFrame(data, ZONE_YEAR)
    got = {r["zone_id"]: r for r in scoring.zone_percentiles(zone_year).collect()}
    latest = max(r[1] for r in data)
    pop = [r for r in data if r[1] == latest]
    by_zone_year = {(r[0], r[1]): r for r in data}
    trips = [r[2] for r in pop]
    growth = []
    for r in pop:
        prior = by_zone_year.get((r[0], r[1] - 1))
        growth.append((r[2] - prior[2]) / prior[2] if prior else 0.0)
    fares = [r[3] / r[4] if r[4] else None for r in pop]
    airport = [r[5] / r[2] for r in pop]
    for values, column in ((trips, "activity_component"), (growth, "growth_component"),
                           (fares, "fare_component"), (airport, "airport_component")):
        for r, expected in zip(pop, _components(values)):
            assert abs(got[r[0]][column] - expected) < 1e-9, (column, r, expected, got[r[0]][column])


def _expected_reason(pickup, dropoff, pu, do, miles, fare, total):
    """The staging rules for a taxi row, in their order, written out in Python."""
    if pickup is None:
        return "missing_pickup"
    if dropoff is None or dropoff <= pickup:
        return "bad_times"
    if pu is None or do is None or not (1 <= pu <= 265) or not (1 <= do <= 265):
        return "bad_zone"
    if miles is None or not (0 <= miles <= 200):
        return "bad_distance"
    if fare is None or fare < 0:
        return "bad_fare"
    if total is None or total < 0:
        return "bad_total"
    if not (dt.datetime(2023, 1, 1) <= pickup < dt.datetime(2026, 1, 1)):
        return "outside_window"
    return None


def _maybe(strategy):
    return st.one_of(st.none(), strategy)


@settings(max_examples=6, deadline=None)
@given(rows=st.lists(st.tuples(
    _maybe(st.sampled_from([dt.datetime(2022, 12, 31, 23, 59, 59), dt.datetime(2023, 1, 1),
                            dt.datetime(2024, 6, 1, 12, 0, 0, 500000), dt.datetime(2026, 1, 1)])),
    _maybe(st.sampled_from([dt.timedelta(0), dt.timedelta(seconds=-5), dt.timedelta(microseconds=300),
                            dt.timedelta(minutes=12)])),
    _maybe(st.sampled_from([0, 1, 57, 265, 266])), _maybe(st.sampled_from([0, 1, 132, 265, 999])),
    _maybe(st.sampled_from([-0.01, 0.0, 3.5, 200.0, 200.01, 98765.0])),
    _maybe(st.sampled_from([-5.0, 0.0, 12.5])), _maybe(st.sampled_from([-1.0, 0.0, 20.0]))),
    min_size=1, max_size=40))
def test_taxi_rejection_reasons_match_the_rules(spark, rows):
    from builders import TAXI_SCHEMA
    from tripmarts.operators import staging
    raw_rows = []
    for i, (pickup, gap, pu, do, miles, fare, total) in enumerate(rows):
        dropoff = pickup + gap if (pickup is not None and gap is not None) else None
        raw_rows.append((1, pickup, dropoff, 1.0, miles, 1.0, "N", pu, do, 1, fare, 0.0, 0.5, 1.0, 0.0, 1.0, total,
                         2.5, 0.0, "yellow_tripdata_2024-06.parquet", i))
    raw = spark.createDataFrame(raw_rows, TAXI_SCHEMA)
    got = {r["source_row_number"]: r["reason"] for r in staging.rejected_trips(raw, "yellow").collect()}
    kept = {r["trip_id"] for r in staging.stage_taxi_trips(raw).collect()}
    for i, row in enumerate(raw_rows):
        want = _expected_reason(row[1], row[2], row[7], row[8], row[4], row[10], row[16])
        assert got.get(i) == want, (row, got.get(i), want)
    assert len(kept) == sum(1 for i in range(len(raw_rows)) if i not in got)
