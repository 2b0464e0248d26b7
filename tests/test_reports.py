"""Published analyses on small hand-made marts: gaps, ties and absent months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmarts.operators import reports
from tripmarts.plans import dashboard


def test_growth_over_a_gap_year_is_null(spark):
    conc = spark.createDataFrame([(2023, 10), (2025, 15)], "pickup_year int, completed_trips bigint")
    got = {r["pickup_year"]: r for r in reports.annual_growth(conc).collect()}
    assert got[2023]["growth_since_first_year"] == 0.0 and got[2023]["yoy_growth"] is None
    assert got[2025]["growth_since_first_year"] == 0.5 and got[2025]["yoy_growth"] is None


def test_peak_hour_ties_go_to_the_earliest_cell(spark):
    hourly = spark.createDataFrame([(1, 3, 9, 5, 1.0), (1, 2, 18, 5, 2.5), (1, 2, 7, 5, 1.0), (1, 4, 1, 2, 1.0)],
                                   "zone_id int, day_of_week int, pickup_hour int, completed_trips bigint, "
                                   "avg_completed_trips_per_observed_day double")
    row = reports.peak_activity_hour(hourly).collect()[0]
    assert (row["day_of_week"], row["pickup_hour"]) == (2, 7)


def test_absent_months_count_as_zero_in_the_baseline(spark):
    fact = spark.createDataFrame(
        [("yellow", dt.date(2024, 1, 1))] * 10 + [("yellow", dt.date(2024, 3, 1))] * 20
        + [("yellow", dt.date(2024, 4, 1))] * 40,
        "service_type string, pickup_month date")
    got = {r["pickup_month"]: r for r in reports.volume_anomaly_check(fact).collect()}
    assert got[dt.date(2024, 3, 1)]["baseline"] is None and not got[dt.date(2024, 3, 1)]["flagged"]
    april = got[dt.date(2024, 4, 1)]
    assert april["baseline"] == 10.0 and april["deviation"] == 3.0 and april["flagged"]


def test_forecasts_start_on_sundays(spark):
    fact = spark.createDataFrame([], "pickup_at timestamp_ntz, pickup_zone_id int, pickup_day_of_week int, "
                                     "pickup_hour int, date_key date")
    with pytest.raises(ValueError):
        reports.zone_hour_baseline_forecast(fact, dt.date(2025, 12, 8))
    assert reports.zone_hour_baseline_forecast(fact).count() == 0


def test_operator_totals_share_by_category(spark):
    market = spark.createDataFrame(
        [("Uber", "HVFHS", 6, 60.0, 6), ("Lyft", "HVFHS", 2, None, 0), ("Yellow Taxi", "Taxi", 2, 30.0, 2)],
        "operator string, service_category string, completed_trips bigint, observed_fare double, "
        "fare_trip_count bigint")
    got = {r["operator"]: r for r in reports.operator_totals(market).collect()}
    assert got["Uber"]["trip_share"] == 0.6 and got["Uber"]["category_share"] == 0.8
    assert got["Lyft"]["avg_observed_fare"] is None and got["Yellow Taxi"]["category_share"] == 0.2
    assert sum(r["trip_share"] for r in got.values()) == pytest.approx(1.0)


def test_approximate_reports_stay_within_their_error(spark):
    """Exact counts and ranks of the same rows; one group has many equal fares, one has none."""
    month = F.lit(dt.date(2024, 1, 1)).alias("pickup_month")
    fact = spark.range(40_000).select(
        month, F.element_at(F.array(F.lit("many"), F.lit("few"), F.lit("unpriced")), (F.col("id") % 3 + 1).cast("int")).alias("operator"),
        F.when(F.col("id") % 3 == 1, F.lit(7)).otherwise(F.xxhash64("id") % 265).cast("int").alias("pickup_zone_id"),
        F.when(F.col("id") % 3 == 0, F.abs(F.xxhash64(F.lit("fare"), "id") % 9000) / 100)
        .when(F.col("id") % 3 == 1, F.when(F.col("id") % 2 == 0, 5.0).otherwise(F.col("id") / 1000)).alias("fare_amount"))
    rows = fact.select("operator", "pickup_zone_id", "fare_amount").collect()
    zones = {r["operator"]: r for r in reports.approx_distinct_pickup_zones(fact).collect()}
    for operator, found in zones.items():
        own = [r["pickup_zone_id"] for r in rows if r["operator"] == operator]
        assert found["trips"] == len(own)
        assert found["approx_zones"] == pytest.approx(len(set(own)), rel=0.05)
    fares = {r["operator"]: r for r in reports.approx_fare_quantiles(fact).collect()}
    assert set(fares) == {"many", "few"}
    for operator, found in fares.items():
        own = [r["fare_amount"] for r in rows if r["operator"] == operator]
        assert found["n"] == len(own)
        for share, value in ((0.5, found["fare_p50"]), (0.9, found["fare_p90"])):
            first, last = sum(f < value for f in own), sum(f <= value for f in own)
            assert value in own and first - 0.01 * len(own) <= share * len(own) <= last + 0.01 * len(own)


@pytest.mark.parametrize("name", ["market", "zones", "fares", "hourly"])
def test_extracts_follow_their_publication_order_with_nulls_last(spark, name):
    keys = dashboard.PUBLICATION_ORDER[name]
    columns = [k.column for k in keys]
    values = [None, 2, 1, 3]
    rows = [(v, *[w] * (len(keys) - 1)) for v in values for w in (values if len(keys) > 1 else [0])]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    found = [tuple(r[c] for c in columns) for r in dashboard.ordered_extract(name, frame).orderBy("position").collect()]

    def place(row):
        return [(v is None, 0 if v is None else -v if k.descending else v) for k, v in zip(keys, row)]

    assert found == sorted(rows, key=place)
