"""Operating analyses against plain-Python versions, on rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from tripmarts import config
from tripmarts.operators import launch_areas, operations, scoring, segments, staging
from tripmarts.plans.warehouse import TripWarehouse

from builders import APP_SCHEMA, app_row, frames

DAY = dt.datetime(2024, 3, 10)


def trips(n=300, seed=6):
    """Pickups around midnight, equal instants, and trips over several days."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        start = DAY + dt.timedelta(minutes=pick.randrange(0, 2880, 5))
        lasts = pick.choice([dt.timedelta(minutes=5), dt.timedelta(minutes=10), dt.timedelta(microseconds=1), dt.timedelta(hours=50)])
        if pick.random() < 0.1:
            lasts = DAY + dt.timedelta(days=3) - start
        rows.append(app_row(i, pickup=start, dropoff=start + lasts, licence=pick.choice(["HV0003", "HV0005"]), pu=pick.choice([1, 48, 79]),
                            do=pick.choice([1, 48, 79]), miles=pick.uniform(0, 9), fare=pick.uniform(1, 40)))
    return rows


@pytest.fixture(scope="module")
def fact(spark):
    return TripWarehouse(frames(spark, app=trips())).fact


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_peaks_equal_counting_every_instant(spark, fact, zone):
    events = defaultdict(list)
    for r in fact.select("operator", "pickup_at", "dropoff_at").collect():
        day = r["pickup_at"].date()
        while dt.datetime.combine(day, dt.time()) < r["dropoff_at"]:
            events[r["operator"], day].append((max(r["pickup_at"], dt.datetime.combine(day, dt.time())), r["dropoff_at"]))
            day += dt.timedelta(days=1)
    want = {}
    for key, spans in events.items():
        counts = {at: sum(a <= at < b for a, b in spans) for at, _ in spans}
        top = max(counts.values())
        want[key] = (top, min(at for at, n in counts.items() if n == top))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {(r["operator"], r["day"]): (r["peak_trips"], r["peak_at"]) for r in operations.peak_concurrent_trips(fact).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want


def test_waits_are_exact_and_odd_requests_have_none(spark):
    columns = [c.split()[0] for c in APP_SCHEMA.split(", ")]
    at, rows, waits = columns.index("request_datetime"), [], []
    for i in range(57):
        row = list(app_row(i))
        wait = [0, 30, 61, 600][i % 4] + i
        row[at] = None if i % 10 == 3 else row[at] + dt.timedelta(seconds=5) if i % 10 == 4 else row[at] - dt.timedelta(seconds=wait)
        waits += [wait / 60] * (i % 10 not in (3, 4))
        rows.append(tuple(row))
    rows.append((*app_row(99, licence="HV0005")[:at], None, *app_row(99)[at + 1:]))
    found = {r["operator"]: tuple(r)[2:] for r in operations.pickup_wait_times(staging.valid_app_requests(frames(spark, app=rows).app)).collect()}
    assert found["Lyft"] == (1, 0, None, None)
    assert found["Uber"] == (57, len(waits), pytest.approx(np.quantile(waits, 0.5)), pytest.approx(np.quantile(waits, 0.9)))


RIDES = "operator string, trip_miles double, trip_minutes double, fare_amount double"


def test_rates_are_those_of_the_fares(spark):
    rides = [("exact", x, y, 3 + 2 * x + 0.5 * y) for x, y in ((1.0, 4.0), (2.0, 5.0), (7.0, 30.0), (0.0, 9.0))]
    rides += [("two", 1.0, 2.0, 5.0), ("two", 3.0, 9.0, 8.0)] * 3 + [("line", x, 3 * x + 1, 9.0 + x) for x in (1.0, 2.5, 4.0)]
    rides += [("flat", x, y, 7.0) for x, y in ((1.0, 4.0), (2.0, 5.0), (7.0, 30.0))] + [("one", 1.0, 1.0, 1.0)]
    got = {r["operator"]: tuple(r)[1:] for r in operations.implied_rate_card(spark.createDataFrame(rides, RIDES)).collect()}
    assert got["exact"] == (4, *map(pytest.approx, (3.0, 2.0, 0.5, 1.0)))
    assert got["two"] == (6, None, None, None, None) and got["line"] == (3, None, None, None, None) and got["one"] == (1, None, None, None, None)
    assert got["flat"][:2] == (3, pytest.approx(7.0)) and got["flat"][4] is None


def test_rates_of_noisy_fares_equal_least_squares(fact):
    rows = [r for r in fact.collect() if r["operator"] == "Uber"]
    design = np.array([[1.0, r["trip_miles"], r["trip_minutes"]] for r in rows])
    rates = np.linalg.lstsq(design, np.array([r["fare_amount"] for r in rows]), rcond=None)[0]
    got = {r["operator"]: r for r in operations.implied_rate_card(fact).collect()}["Uber"]
    assert [got["base_fare"], got["mile_rate"], got["minute_rate"]] == pytest.approx(rates.tolist())


def test_segments_are_settled_and_complete(spark):
    pick = random.Random(1)
    rows = [(zone, hour // 24, hour % 24) for zone in range(1, 41) for hour in [pick.randrange(zone % 6 * 20, zone % 6 * 20 + 40) for _ in range(30 + zone)]]
    found = segments.zone_demand_segments(spark.createDataFrame(rows, "pickup_zone_id int, pickup_day_of_week int, pickup_hour int")).toPandas()
    assert sorted(found["zone_id"]) == list(range(1, 41)) and set(found["segment"]) == {1, 2, 3, 4, 5}
    assert found["completed_trips"].sum() == len(rows)
    profile = {z: np.bincount([24 * d + h for zone, d, h in rows if zone == z], minlength=168) / (30 + z) for z in range(1, 41)}
    centre = {s: np.mean([profile[z] for z in part["zone_id"]], axis=0) for s, part in found.groupby("segment")}
    for r in found.itertuples():
        away = {s: np.linalg.norm(profile[r.zone_id] - c) for s, c in centre.items()}
        assert r.distance == pytest.approx(away[r.segment]) and away[r.segment] <= min(away.values()) + 1e-9
    sizes = found.groupby("segment")["completed_trips"].sum()
    assert list(sizes) == sorted(sizes, reverse=True)


def test_fewer_profiles_than_segments(spark):
    rows = [(3, 0, 1), (3, 0, 2), (4, 0, 1), (4, 0, 2), (4, 0, 1), (4, 0, 2), (9, 6, 23)]
    schema = "pickup_zone_id int, pickup_day_of_week int, pickup_hour int"
    got = segments.zone_demand_segments(spark.createDataFrame(rows, schema)).collect()
    assert {(r["zone_id"], r["segment"], r["distance"]) for r in got} == {(3, 1, 0.0), (4, 1, 0.0), (9, 2, 0.0)}
    assert segments.zone_demand_segments(spark.createDataFrame([], schema)).count() == 0


def test_groups_survive_awkward_starts():
    for seed in range(30):
        points = np.random.default_rng(seed).integers(0, 4, (40, 3)).astype(float)
        group, distance = segments.settled_groups(points, 7)
        centres = np.array([points[group == g].mean(0) for g in range(7)])
        away = np.linalg.norm(points[:, None] - centres, axis=2)
        assert (distance <= away.min(1) + 1e-9).all()


def test_proposing_the_current_weights_changes_nothing(spark, sf0001):
    from tripmarts.sources.tables import RawSources
    wh = TripWarehouse(RawSources.read(spark, sf0001))
    same = scoring.score_weight_review(wh.zone_year, wh.dim_zone, dict(config.SCORE_WEIGHTS))
    assert same.where("current_score != proposed_score or position_change != 0").count() == 0 < same.count()
    for wrong in ({"activity": 1.0}, {"activity": 1.5, "growth": -0.5, "fare": 0.0, "airport": 0.0},
                  dict.fromkeys(("activity", "growth", "fare", "airport"), 0.2), dict.fromkeys(("activity", "growth", "fare", "airport"), float("nan"))):
        with pytest.raises(ValueError):
            scoring.score_weight_review(wh.zone_year, wh.dim_zone, wrong)


def test_areas_take_the_zone_that_adds_most_trips(spark):
    pick = random.Random(3)
    rides = [(pick.choice([2, 3, 5, 8, 13, 21, 34]), pick.choice([2, 3, 5, 8, 13, 21, 55])) for _ in range(60)]
    zones = sorted({z for ride in rides for z in ride})
    want = set()
    for start in zones:
        area = [start]
        while True:
            inside = sum(a in area and b in area for a, b in rides)
            want.add((start, len(area), area[-1], inside, inside / len(rides)))
            rest = [z for z in zones if z not in area]
            if not rest:
                break
            area.append(min(rest, key=lambda z: (-sum(a in area + [z] and b in area + [z] for a, b in rides), z)))
    fact = spark.createDataFrame(rides, "pickup_zone_id int, dropoff_zone_id int")
    for size in (1, 4, 99):
        got = [tuple(r) for r in launch_areas.launch_area_growth(fact, size).collect()]
        assert len(got) == len(set(got)) and set(got) == {w for w in want if w[1] <= size}
    assert launch_areas.launch_area_growth(fact.limit(0)).count() == 0
    with pytest.raises(ValueError):
        launch_areas.launch_area_growth(fact, 0)
