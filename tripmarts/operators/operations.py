"""Analyses of how operators run: trips under way at once, corridors, waits and prices.

Each reads the trips once and collapses them in the tasks that read them; what follows works on
instants, corridors or operators. A hot operator or zone is one row for each task and group before it
crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions import columns as C

WAIT_QUANTILES = (0.5, 0.9)

LEAST_SPREAD = 1e-12
"""Part of the miles' and minutes' variance that must be their own for the two rates to be told apart."""


def peak_concurrent_trips(fact: DataFrame) -> DataFrame:
    """Most trips that each operator had under way at one instant of each day, and the first such instant.

    A trip is under way from its pickup up to, not including, its dropoff, and counts on every day it
    touches. Each day of an operator is worked on its own: trips carried over midnight start that day at
    00:00. Changes at one instant are added up first, so one that ends as another starts makes no peak.
    """
    day = F.explode(F.sequence(F.to_date("pickup_at"), F.to_date(F.col("dropoff_at") - F.expr("INTERVAL 1 MICROSECOND")),
                               F.expr("INTERVAL 1 DAY")))
    touched = fact.select("operator", "pickup_at", "dropoff_at", day.alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    changes = touched.select("operator", "day", F.explode(F.array(
        F.struct(F.greatest("pickup_at", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.when(F.to_date("dropoff_at") == F.col("day"), F.col("dropoff_at")).alias("at"), F.lit(-1).alias("change")))).alias("c"))
    instants = changes.where("c.at is not null").groupBy("operator", "day", "c.at").agg(F.sum("c.change").alias("change"))
    so_far = Window.partitionBy("operator", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (instants.withColumn("under_way", F.sum("change").over(so_far)).groupBy("operator", "day")
            .agg(F.min(F.struct((-F.col("under_way")).alias("negative"), "at")).alias("peak"))
            .select("operator", "day", (-F.col("peak.negative")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))


def corridor_flows(fact: DataFrame) -> DataFrame:
    """Trips, return traffic, share of the pickup zone's trips, fare and duration of every pair of zones.

    A corridor finds its opposite direction among the few rows of the same two zones.
    """
    flows = fact.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count("*").alias("completed_trips"), F.avg("fare_amount").alias("avg_observed_fare"), F.avg("trip_minutes").alias("avg_trip_minutes"))
    trips, within = F.col("completed_trips"), F.col("pickup_zone_id") == F.col("dropoff_zone_id")
    both_ways = F.sum(trips).over(Window.partitionBy(F.least("pickup_zone_id", "dropoff_zone_id"), F.greatest("pickup_zone_id", "dropoff_zone_id")))
    return flows.select(
        "pickup_zone_id", "dropoff_zone_id", "completed_trips", F.when(within, trips).otherwise(both_ways - trips).alias("return_trips"),
        C.ratio(trips, F.sum(trips).over(Window.partitionBy("pickup_zone_id"))).alias("origin_share"), "avg_observed_fare", "avg_trip_minutes")


def pickup_wait_times(requests: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the minutes from request to pickup, per zone and operator.

    `requests` has operator, pickup_zone_id, request_at and pickup_at. A row whose request is missing or
    later than its pickup is a completed trip without a wait. Waits are whole seconds, so what a group
    keeps is a count for each length of wait, not its trips.
    """
    wait = F.when(F.col("request_at") <= F.col("pickup_at"), C.epoch_seconds("pickup_at") - C.epoch_seconds("request_at"))
    found = requests.groupBy("pickup_zone_id", "operator").agg(
        F.count("*").alias("completed_trips"), F.count(wait).alias("timed_trips"), F.percentile(wait, list(WAIT_QUANTILES)).alias("seconds"))
    return found.select("pickup_zone_id", "operator", "completed_trips", "timed_trips",
                        (F.get("seconds", F.lit(0)) / 60).alias("median_wait_minutes"), (F.get("seconds", F.lit(1)) / 60).alias("p90_wait_minutes"))


def implied_rate_card(fact: DataFrame) -> DataFrame:
    """Base fare and rates per mile and minute that fit each operator's fares best by least squares.

    One pass gathers the means, variances and covariances of fare, miles and minutes, merged in a way
    that keeps their digits; the rates follow from them. They are NULL where the trips leave them open:
    too few different trips, or minutes that follow from the miles. r_squared is also NULL where all
    fares are equal.
    """
    fare, miles, minutes = "fare_amount", "trip_miles", "trip_minutes"
    sums = fact.groupBy("operator").agg(
        F.count("*").alias("completed_trips"), F.avg(fare).alias("f"), F.avg(miles).alias("x"), F.avg(minutes).alias("y"),
        F.var_pop(fare).alias("ff"), F.var_pop(miles).alias("xx"), F.var_pop(minutes).alias("yy"), F.covar_pop(miles, minutes).alias("xy"),
        F.covar_pop(miles, fare).alias("xf"), F.covar_pop(minutes, fare).alias("yf"), (F.min(fare) < F.max(fare)).alias("fares_differ"))
    own = F.expr("xx * yy - xy * xy")
    rates = (sums.withColumn("own", F.when(own > LEAST_SPREAD * F.col("xx") * F.col("yy"), own))
             .withColumn("mile_rate", F.expr("(xf * yy - yf * xy) / own")).withColumn("minute_rate", F.expr("(yf * xx - xf * xy) / own")))
    return rates.select("operator", "completed_trips", F.expr("f - mile_rate * x - minute_rate * y").alias("base_fare"), "mile_rate", "minute_rate",
                        F.when(F.col("fares_differ"), F.expr("(mile_rate * xf + minute_rate * yf) / ff")).alias("r_squared"))


def matched_fare_gap(fact: DataFrame) -> DataFrame:
    """What each operator charges more than each other one for trips between the same zones in the same month.

    Operators are compared on the average fares of the like trips both have, weighted by the trips of the
    first. Each kind of trip has one row for each operator, so a pair costs no more than the operators do.
    """
    kind = ["pickup_zone_id", "dropoff_zone_id", "pickup_month"]
    fares = fact.where("fare_amount is not null").groupBy(*kind, "operator").agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    together = F.collect_list(F.struct("operator", "trips", "fares")).over(Window.partitionBy(*kind))
    pairs = (fares.withColumn("alike", together).withColumn("other", F.explode("alike")).where("other.operator != operator")
             .groupBy("operator", F.col("other.operator").alias("other_operator"))
             .agg(F.sum("trips").alias("matched_trips"), F.sum("fares").alias("own"),
                  F.sum(F.col("trips") * F.col("other.fares") / F.col("other.trips")).alias("others")))
    totals = fares.groupBy("operator").agg(F.sum("trips").alias("all_trips"))
    own, others = C.ratio("own", "matched_trips"), C.ratio("others", "matched_trips")
    return pairs.join(totals, "operator").select(
        "operator", "other_operator", "matched_trips", C.ratio("matched_trips", "all_trips").alias("matched_share"),
        own.alias("avg_observed_fare"), others.alias("other_avg_observed_fare"), (own - others).alias("fare_gap"))
