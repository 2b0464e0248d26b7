"""Worked examples of the marts, the score, the dashboard views and the publication gate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmarts.operators import marts, quality, scoring, slices
from tripmarts.plans import dashboard

from builders import app_row, frames, taxi_row

ZONE_YEAR = "zone_id int, pickup_year int, completed_trips bigint, observed_fare double, " \
            "fare_trip_count bigint, airport_trips bigint"


def test_opportunity_score_worked_example(spark):
    zone_year = spark.createDataFrame([
        (132, 2023, 200, 10000.0, 200, 200), (132, 2024, 180, 9000.0, 180, 180),
        (10, 2023, 100, 2000.0, 100, 10), (10, 2024, 150, 3000.0, 150, 15),
        (20, 2022, 50, 500.0, 50, 0), (20, 2024, 150, 1500.0, 150, 0),
        (40, 2023, 50, 1500.0, 50, 0), (40, 2024, 60, 1800.0, 60, 0),
        (30, 2023, 80, 800.0, 80, 0)], ZONE_YEAR)
    zones = spark.createDataFrame([(z, "Northmoor", f"Zone {z}") for z in (132, 10, 20, 30)],
                                  "zone_id int, borough string, zone_name string")
    got = {r["zone_id"]: r for r in scoring.zone_opportunity(zone_year, zones).collect()}
    assert set(got) == {132, 10, 20}
    assert got[132]["opportunity_score"] == 70.0
    assert got[10]["opportunity_score"] == 58.33
    assert got[20]["opportunity_score"] == 21.67
    assert [got[10][c] for c in scoring.COMPONENT_COLUMNS] == [33.33, 100.0, 33.33, 66.67]
    assert got[20]["yoy_completed_trip_growth"] is None and got[20]["prior_year_completed_trips"] is None
    assert got[132]["yoy_completed_trip_growth"] == pytest.approx(-0.1)
    assert all(r["analysis_year"] == 2024 for r in got.values())


def test_lone_zone_scores_zero(spark):
    zone_year = spark.createDataFrame([(5, 2024, 3, 30.0, 3, 0)], ZONE_YEAR)
    zones = spark.createDataFrame([(5, "B", "Z")], "zone_id int, borough string, zone_name string")
    row = scoring.zone_opportunity(zone_year, zones).collect()[0]
    assert row["opportunity_score"] == 0.0


def _fact(spark, taxi=(), app=(), zones=None):
    from tripmarts.plans.warehouse import TripWarehouse
    return TripWarehouse(frames(spark, taxi, app, zones))


def test_fare_per_paid_mile_keeps_zero_mile_fares(spark):
    wh = _fact(spark, taxi=[taxi_row(0, fare=10.0, miles=2.0), taxi_row(1, fare=20.0, miles=3.0),
                            taxi_row(2, fare=5.0, miles=0.0)])
    row = wh.fare_positioning.collect()[0]
    assert row["paid_miles"] == 5.0 and row["fare_per_paid_mile"] == 7.0 and row["completed_trips"] == 3


def test_paid_miles_is_null_without_positive_miles(spark):
    row = _fact(spark, taxi=[taxi_row(0, miles=0.0)]).fare_positioning.collect()[0]
    assert row["paid_miles"] is None and row["fare_per_paid_mile"] is None


def test_observed_days_are_days_with_a_trip_in_the_cell(spark):
    monday, next_monday = dt.datetime(2024, 5, 6, 8, 5), dt.datetime(2024, 5, 13, 8, 20)
    rows = [taxi_row(i, pickup=monday + dt.timedelta(minutes=i)) for i in range(3)] + [taxi_row(3, pickup=next_monday)]
    row = _fact(spark, taxi=rows).hourly_demand.collect()[0]
    assert (row["completed_trips"], row["observed_days"], row["avg_completed_trips_per_observed_day"]) == (4, 2, 2.0)
    assert (row["day_of_week"], row["pickup_hour"]) == (1, 8)


def test_concentration_index(spark):
    facts = spark.createDataFrame(
        [(2024, "A")] * 60 + [(2024, "B")] * 25 + [(2024, "C")] * 15 + [(2025, "A")] * 7,
        "pickup_year int, operator string")
    got = {r["pickup_year"]: (r["completed_trip_hhi"], r["completed_trips"])
           for r in marts.market_concentration(facts).collect()}
    assert got == {2024: (4450.0, 100), 2025: (10000.0, 7)}


def test_market_shares_and_orphan_zones(spark):
    wh = _fact(spark, app=[app_row(0, pu=48), app_row(1, pu=48, licence="HV0005"), app_row(2, pu=57)],
               taxi=[taxi_row(0, pu=48), taxi_row(1, pu=265)])
    market = wh.market_overview.collect()
    shares = {(r["borough"], r["operator"]): r["completed_trip_share"] for r in market}
    assert shares == {("Northmoor", "Uber"): 1 / 3, ("Northmoor", "Lyft"): 1 / 3,
                      ("Northmoor", "Yellow Taxi"): 1 / 3, (None, "Yellow Taxi"): 1.0}
    fares = {r["operator"]: r["completed_trips"] for r in wh.fare_positioning.collect()}
    assert fares["Uber"] == 2


def test_calendar_fills_gaps(spark):
    wh = _fact(spark, taxi=[taxi_row(0, pickup=dt.datetime(2024, 2, 28, 9)), taxi_row(1, pickup=dt.datetime(2024, 3, 1, 9))])
    dates = wh.dim_date.orderBy("date_key").collect()
    assert [d["date_key"] for d in dates] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert dates[0]["month_name"] == "February" and dates[0]["day_name"] == "Wednesday"
    assert [d["is_weekend"] for d in dates] == [False, False, False]


def test_rollup_recomputes_average_from_sums(spark):
    market = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "X", "Uber", "HVFHS", 10, 100.0, 10), (dt.date(2024, 1, 1), "Y", "Uber", "HVFHS", 2, 60.0, 2),
         (dt.date(2024, 1, 1), "Y", "Via", "HVFHS", 1, None, 0)],
        "pickup_month date, borough string, operator string, service_category string, completed_trips bigint, "
        "observed_fare double, fare_trip_count bigint")
    got = {r["operator"]: r for r in slices.market_rollup(market).collect()}
    assert got["Uber"]["avg_observed_fare"] == pytest.approx(160 / 12)
    assert got["Via"]["avg_observed_fare"] is None and got["Via"]["observed_fare"] == 0.0
    empty = slices.slice_kpis(market, spark.createDataFrame([], "zone_id int, borough string"),
                              slices.SliceFilter(year=1999)).collect()[0]
    assert empty["completed_trips"] == 0 and empty["avg_observed_fare"] is None and empty["first_month"] is None


def test_breakdown_falls_back_to_the_best_zone(spark):
    zones = spark.createDataFrame(
        [(1, "A", "Zone 1", 50.0, 1.0, 2.0, 3.0, 4.0), (2, "A", "Zone 2", 70.0, 5.0, 6.0, 7.0, 8.0),
         (3, "B", "Zone 3", 90.0, 9.0, 9.0, 9.0, 9.0)],
        "zone_id int, borough string, zone_name string, opportunity_score double, activity_component double, "
        "growth_component double, fare_component double, airport_component double")
    shown = slices.zone_score_breakdown(zones, borough="A", zone_id=3).collect()
    assert {r["zone_id"] for r in shown} == {2} and len(shown) == 4
    shown = slices.zone_score_breakdown(zones, borough="A", zone_id=1).collect()
    assert {r["component"]: r["value"] for r in shown} == {"activity": 1.0, "growth": 2.0, "fare": 3.0, "airport": 4.0}
    assert slices.zone_score_breakdown(zones, borough="none").count() == 0
    ranking = slices.zone_ranking(zones).orderBy("position").collect()
    assert [r["zone_id"] for r in ranking] == [3, 2, 1]


def test_heatmap_has_every_cell_and_a_floor(spark):
    hourly = spark.createDataFrame([(1, 2, 5, 4.0), (1, 2, 6, 1.0)],
                                   "zone_id int, day_of_week int, pickup_hour int, avg_completed_trips_per_observed_day double")
    heat = slices.demand_heatmap(slices.weekday_hour_grid(hourly)).collect()
    assert len(heat) == 168
    levels = {(r["day_of_week"], r["pickup_hour"]): r["level"] for r in heat}
    assert levels[(2, 5)] == 1.0 and levels[(2, 6)] == 0.25 and levels[(0, 0)] == 0.03


def _datasets(spark, score=50.0, drop=None):
    one = spark.range(1)
    found = {name: one.select(F.lit(1).alias("x")) for name in dashboard.DATASETS}
    found["zones"] = one.select(F.lit(score).alias("opportunity_score"), F.lit("Z").alias("zone_name"))
    found["market"] = one.select(F.lit(0.5).alias("completed_trip_share"), F.lit(dt.date(2024, 1, 1)).alias("pickup_month"),
                                 F.lit("B").alias("borough"), F.lit("Uber").alias("operator"))
    found["fares"] = one.select(F.lit(dt.date(2024, 1, 1)).alias("pickup_month"), F.lit("Uber").alias("operator"))
    found["hourly"] = one.select(F.lit(1).alias("zone_id"), F.lit(0).alias("day_of_week"), F.lit(0).alias("pickup_hour"))
    if drop:
        found[drop] = None
    return found


@pytest.mark.parametrize("score,drop", [(101.0, None), (50.0, "metadata")])
def test_failed_gate_writes_nothing(spark, tmp_path, score, drop):
    target = str(tmp_path / "out")
    with pytest.raises(dashboard.PublishBlocked):
        dashboard.export_dashboard(spark, _datasets(spark, score, drop), target)
    assert not (tmp_path / "out").exists()


def test_export_round_trip(spark, tmp_path):
    from tripmarts.sources import contracts
    target = str(tmp_path / "out")
    found = _datasets(spark)
    manifest = {r["dataset"]: r["row_count"] for r in dashboard.export_dashboard(spark, found, target).manifest.collect()}
    assert manifest == {name: 1 for name in dashboard.DATASETS}
    read = contracts.read_envelopes(spark, target, dashboard.DATASETS).collect()
    assert all(r["row_count"] == r["data_rows"] == 1 and r["schema_version"] == "1.0.0" for r in read)
    back = contracts.read_rows(spark, target, "market", found["market"].schema).collect()
    assert back == found["market"].collect()


def test_checks_find_seeded_faults(spark):
    wh = _fact(spark, taxi=[taxi_row(i, pu=48) for i in range(4)] + [taxi_row(9, pu=57)],
               app=[app_row(0), app_row(0)])
    assert quality.check_row_counts(wh.conformed, wh.fact).count() == 0
    assert quality.check_row_counts(wh.conformed, wh.fact.limit(2)).count() == 1
    market = wh.market_overview
    assert quality.check_shares_sum(market).count() == 0
    doubled = market.withColumn("completed_trip_share", F.col("completed_trip_share") * 2)
    assert quality.check_shares_sum(doubled).count() > 0
    assert quality.check_ratio_reconciles(market).count() == 0
    assert quality.check_ratio_reconciles(market.withColumn("avg_observed_fare", F.lit(-3.0))).count() > 0
    zones = wh.zone_opportunity
    assert quality.check_score_bounds(zones).count() == 0
    assert quality.check_score_bounds(zones.withColumn("opportunity_score", F.lit(101.0))).count() == zones.count()
    fares = wh.fare_positioning
    assert quality.check_non_negative(fares).count() == 0
    assert quality.check_non_negative(fares.withColumn("avg_observed_fare", F.lit(-1.0))).count() == fares.count()
    tables = {"fct_trips": wh.fact, "dim_service": wh.dim_service, "dim_zone": wh.dim_zone, "dim_date": wh.dim_date,
              "hourly_demand": wh.hourly_demand}
    rel = {r["child_column"]: (r["violating_rows"], r["orphan_values"]) for r in
           quality.check_relationships(tables).collect() if r["child_table"] == "fct_trips"}
    assert rel == {"service_key": (0, 0), "pickup_zone_id": (1, 1), "date_key": (0, 0)}
    dup = quality.check_unique({"fct_trips": wh.fact}, (("fct_trips", "trip_id"),)).collect()
    assert len(dup) == 1 and dup[0]["occurrences"] == 2
    modes = spark.createDataFrame([("local",), ("LOCAL",), ("Local ",), (None,)], "data_mode string")
    bad = quality.check_accepted_values({"load_runs": modes}, (("data_mode", "load_runs", "data_mode", ("sample", "local")),))
    assert sorted(r["value"] for r in bad.collect()) == ["LOCAL", "Local "]


def test_row_count_check_against_a_known_total(spark):
    wh = _fact(spark, taxi=[taxi_row(i) for i in range(3)])
    known = spark.createDataFrame([(3,)], "conformed_rows bigint")
    assert quality.counts_differ(known, wh.fact).count() == 0
    assert quality.counts_differ(known, wh.fact.limit(1)).collect()[0]["fact_rows"] == 1


def test_envelope_reader_rejects_mixed_versions_and_bad_counts(spark, tmp_path):
    from tripmarts.sources import contracts
    one = spark.range(2).select(F.col("id").alias("x"))
    contracts.write_envelope(contracts.envelope(one, (), "1.0.0"), str(tmp_path / "a.json"))
    contracts.write_envelope(contracts.envelope(one, (), "2.0.0"), str(tmp_path / "b.json"))
    with pytest.raises(contracts.ContractError, match="b"):
        contracts.read_envelopes(spark, str(tmp_path), ["a", "b"])
    # A hand-written envelope whose declared count disagrees with its array (made up for the test).
    (tmp_path / "c.json").mkdir()
    (tmp_path / "c.json" / "part-0.txt").write_text('{"data":[{"x":1}],"row_count":5,"schema_version":"1.0.0"}')
    with pytest.raises(contracts.ContractError, match="dataset c"):
        contracts.read_envelopes(spark, str(tmp_path), ["a", "c"])
    assert [r["data_rows"] for r in contracts.read_envelopes(spark, str(tmp_path), ["a"]).collect()] == [2]
