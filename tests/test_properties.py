"""Results do not depend on how the input is split, and rollups equal direct aggregation."""

import pytest
from pyspark.sql import functions as F

from tripmarts.operators import slices
from tripmarts.plans.warehouse import TripWarehouse
from tripmarts.sources.tables import RawSources

from oracle import assert_same_rows


@pytest.mark.parametrize("parts", [1, 7])
def test_marts_survive_repartitioning(spark, sf0001, parts):
    base = RawSources.read(spark, sf0001)
    shuffled = RawSources(base.taxi.repartition(parts, "source_row_number"),
                          base.app.repartition(parts, F.rand(seed=parts)), base.zones.repartition(parts))
    for name in ("market_overview", "hourly_demand", "zone_opportunity", "market_concentration"):
        a = TripWarehouse(base).relation(name).toPandas()
        b = TripWarehouse(shuffled).relation(name).toPandas()
        assert_same_rows(b, a, loose={"opportunity_score": 0.0100001})


def test_rollup_of_the_whole_market_equals_direct_aggregation(spark, sf0001):
    wh = TripWarehouse(RawSources.read(spark, sf0001))
    rollup = slices.market_rollup(wh.market_overview)
    direct = (wh.fact.join(wh.dim_zone.select(F.col("zone_id").alias("pickup_zone_id")), "pickup_zone_id")
              .groupBy("pickup_month", "operator").agg(F.count(F.lit(1)).alias("completed_trips"),
                                                       F.sum("fare_amount").alias("observed_fare")))
    got = {(r["pickup_month"], r["operator"]): (r["completed_trips"], r["observed_fare"]) for r in rollup.collect()}
    want = {(r["pickup_month"], r["operator"]): (r["completed_trips"], r["observed_fare"] or 0.0) for r in direct.collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])


def test_rebuild_gives_the_same_scores(spark, sf0001):
    a = TripWarehouse(RawSources.read(spark, sf0001)).zone_opportunity.toPandas()
    b = TripWarehouse(RawSources.read(spark, sf0001)).zone_opportunity.toPandas()
    assert_same_rows(a, b, atol=0.0)
