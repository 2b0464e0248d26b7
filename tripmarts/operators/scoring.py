"""Zone opportunity scoring.

The trip fact collapses once into zone-year metrics (at most 265 zones per year in the window),
and everything after that runs on those few rows: the prior-year frame, the latest-year filter,
the percentile ranks and the label join. The zone-year aggregate is referenced once, so the
trips are scanned once. Unpartitioned windows are therefore safe here: their
input is bounded by the zone count, not by the trip count.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.functions import columns as C
from tripmarts.functions.joins import bounded_broadcast, zone_bound

COMPONENT_COLUMNS = ("activity_component", "growth_component", "fare_component", "airport_component")


def zone_yearly_metrics(conformed: DataFrame) -> DataFrame:
    """Trips, fare sum, fare count and airport trips per pickup zone and year."""
    return (conformed.groupBy(F.col("pickup_zone_id").alias("zone_id"), "pickup_year")
            .agg(F.count(F.lit(1)).alias("completed_trips"),
                 F.sum("fare_amount").alias("observed_fare"),
                 F.count("fare_amount").alias("fare_trip_count"),
                 F.count_if(F.col("is_airport_trip")).alias("airport_trips")))


def zone_ratios(zone_year: DataFrame) -> DataFrame:
    """Average fare and airport-trip share from the additive parts."""
    return zone_year.select(
        "zone_id", "pickup_year",
        C.ratio("observed_fare", "fare_trip_count").alias("avg_observed_fare"),
        C.ratio("airport_trips", "completed_trips").alias("airport_trip_share"))


def _all_rows() -> Window:
    return Window.partitionBy()


def latest_year_zones(zone_year: DataFrame) -> DataFrame:
    """Zone-year rows of the single latest year found anywhere in the input.

    The latest year comes from a window over all zone-year rows (at most 265 per year), so the
    input is read once instead of once more for a separate maximum.
    """
    return (zone_year.withColumn("_latest", F.max("pickup_year").over(_all_rows()))
            .where(F.col("pickup_year") == F.col("_latest")).select(*zone_year.columns))


def with_prior_year(zone_year: DataFrame) -> DataFrame:
    """Adds the zone's trips in exactly the year before, NULL when that year has none.

    A range frame of [-1, -1] on the year value reaches only the row of year - 1, so a gap year
    gives NULL rather than growth over two years.
    """
    prior = Window.partitionBy("zone_id").orderBy("pickup_year").rangeBetween(-1, -1)
    return zone_year.withColumn("prior_year_completed_trips", F.max("completed_trips").over(prior))


def _growth() -> F.Column:
    return ((F.col("completed_trips") - F.col("prior_year_completed_trips")).cast("double")
            / F.col("prior_year_completed_trips").cast("double"))


def zone_yoy_growth(zone_year: DataFrame) -> DataFrame:
    """Trips of exactly the year before and growth; a gap year gives NULL, never a two-year step."""
    return with_prior_year(zone_year).select(
        "zone_id", "pickup_year", "completed_trips", "prior_year_completed_trips",
        _growth().alias("yoy_completed_trip_growth"))


def percentile_component(value: str, name: str) -> F.Column:
    """100 x share of the population strictly below the value; ties take the lowest rank, a lone
    row gets 0, NULLs sort last."""
    w = Window.orderBy(F.col(value).asc_nulls_last())
    return (F.percent_rank().over(w) * F.lit(100.0)).alias(name)


def _scored_population(zone_year: DataFrame) -> DataFrame:
    pop = (latest_year_zones(with_prior_year(zone_year))
           .withColumns({
               "yoy_completed_trip_growth": _growth(),
               "avg_observed_fare": C.ratio("observed_fare", "fare_trip_count"),
               "airport_trip_share": C.ratio("airport_trips", "completed_trips"),
           })
           .withColumn("_growth_rank_value", F.coalesce(F.col("yoy_completed_trip_growth"), F.lit(0.0))))
    # The four ranks are unpartitioned windows over at most 265 latest-year zones.
    return pop.select(
        "*",
        percentile_component("completed_trips", "activity_component"),
        percentile_component("_growth_rank_value", "growth_component"),
        percentile_component("avg_observed_fare", "fare_component"),
        percentile_component("airport_trip_share", "airport_component"),
    )


def zone_percentiles(zone_year: DataFrame) -> DataFrame:
    """Unrounded percentile components for the zones of the latest year, lookup ignored."""
    return _scored_population(zone_year).select("zone_id", *COMPONENT_COLUMNS)


def scored_zone_labels(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Borough and zone name of scored zones, joined after ranking: unknown zones drop out here."""
    labels = bounded_broadcast(zones.select("zone_id", "borough", "zone_name"), zone_bound())
    return scored.join(labels, "zone_id", "inner")


def _weighted(weights) -> F.Column:
    """Sum of the components in weight order."""
    return reduce(add, [F.lit(float(weight)) * F.col(component) for (_, weight), component in zip(weights, COMPONENT_COLUMNS)])


def zone_opportunity(zone_year: DataFrame, zones: DataFrame, weights=config.SCORE_WEIGHTS) -> DataFrame:
    """Weighted percentile score of latest-year zones, labelled from the zone dimension.

    Zones missing from the lookup take part in the ranking and only then drop out. The score
    adds the unrounded components in weight order; score and components are rounded last.
    """
    scored = _scored_population(zone_year).withColumn("opportunity_score", _weighted(weights))
    return (scored_zone_labels(scored, zones)
            .select("zone_id", "borough", "zone_name",
                    F.col("pickup_year").alias("analysis_year"),
                    "completed_trips", "prior_year_completed_trips", "yoy_completed_trip_growth",
                    "avg_observed_fare", "airport_trip_share",
                    *[C.round2(c).alias(c) for c in COMPONENT_COLUMNS],
                    C.round2("opportunity_score").alias("opportunity_score")))


def score_weight_review(zone_year: DataFrame, zones: DataFrame, proposed: dict[str, float], current=config.SCORE_WEIGHTS) -> DataFrame:
    """Score and position of every ranked zone under the current and the proposed weights.

    `proposed` has a weight for each component of the current ones; they must not be negative and must add
    up to 1. Positions go by score, then name, then id; position_change is positive where a zone rises.
    """
    names = [name for name, _ in current]
    if set(proposed) != set(names) or not all(w >= 0 for w in proposed.values()) or not abs(sum(proposed.values()) - 1) <= 1e-9:
        raise ValueError(f"weights for {names} must not be negative and must add up to 1, not {proposed}")
    scored = _scored_population(zone_year).withColumns({
        "current_score": C.round2(_weighted(current)), "proposed_score": C.round2(_weighted([(n, proposed[n]) for n in names]))})

    def position(score: str) -> F.Column:
        return F.row_number().over(Window.orderBy(F.col(score).desc_nulls_last(), F.col("zone_name").asc_nulls_last(), "zone_id")).cast("bigint")

    return (scored_zone_labels(scored, zones)
            .withColumns({"current_position": position("current_score"), "proposed_position": position("proposed_score")})
            .select("zone_id", "borough", "zone_name", "current_score", "proposed_score", "current_position", "proposed_position",
                    (F.col("current_position") - F.col("proposed_position")).alias("position_change")))
