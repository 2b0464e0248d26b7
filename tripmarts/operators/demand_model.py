"""A learned forecast of weekly trips per pickup zone, weekday and hour, with rolling-origin scoring.

Features of a target week's cell are calendar fields (weekday, hour, month) and history: the
same cell's trips one to four weeks before, their mean (the seasonal baseline) and the zone's
average cell level over those weeks. The model is fitted and applied only to warm cells, those
with some history; which cells are warm depends on the features alone, never on the target.
A cold cell (no history) is forecast as 0 by both the model and the baseline, so both carry its
actual trips as error. Cells of a zone with neither history nor trips add 0 to both errors and
count in the denominator (zones x 168 cells), as in the baseline backtest.

For each origin the model (MLlib gradient-boosted trees) is fitted on target weeks before the
origin only and scored on the origin's week, next to the baseline on the same cells.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmarts.functions import columns as C
from tripmarts.sources.store import TableStore

HISTORY_WEEKS = 4
LAGS = tuple(f"lag{k}" for k in range(1, HISTORY_WEEKS + 1))
FEATURES = ("day_of_week", "pickup_hour", "month", *LAGS, "baseline", "zone_level")


def weekly_cells(fact: DataFrame) -> DataFrame:
    """Trips per zone, Sunday-started week, weekday and hour."""
    week = F.date_sub(F.col("date_key"), F.dayofweek("date_key") - 1)
    return fact.groupBy(F.col("pickup_zone_id").alias("zone_id"), week.alias("week"),
                        F.col("pickup_day_of_week").alias("day_of_week"), "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"))


def cell_features(weekly: DataFrame) -> DataFrame:
    """One row per zone, target week and cell with trips in the week or in the four before it.

    Each weekly count is sent to its own week (as the label) and to the four weeks after it (as
    lags), then summed per target cell: no self-join and one shuffle.
    """
    lag = F.explode(F.sequence(F.lit(0), F.lit(HISTORY_WEEKS))).alias("lag")
    spread = weekly.select("*", lag).select(
        "zone_id", "day_of_week", "pickup_hour", F.date_add("week", F.col("lag") * 7).alias("target_week"),
        *[F.when(F.col("lag") == k, F.col("n")).otherwise(0).alias(f"_l{k}") for k in range(HISTORY_WEEKS + 1)])
    cells = spread.groupBy("zone_id", "target_week", "day_of_week", "pickup_hour").agg(
        *[F.sum(f"_l{k}").alias(f"_l{k}") for k in range(HISTORY_WEEKS + 1)])
    history = sum((F.col(f"_l{k}") for k in range(1, HISTORY_WEEKS + 1)), F.lit(0))
    zone_week = Window.partitionBy("zone_id", "target_week")
    return cells.select(
        "zone_id", "target_week", "day_of_week", "pickup_hour",
        F.month("target_week").alias("month"),
        F.col("_l0").cast("double").alias("label"),
        *[F.col(f"_l{k}").cast("double").alias(f"lag{k}") for k in range(1, HISTORY_WEEKS + 1)],
        (history / F.lit(float(HISTORY_WEEKS))).alias("baseline"),
        (F.sum(history).over(zone_week) / F.lit(float(HISTORY_WEEKS * 168))).alias("zone_level"),
        (history > 0).alias("warm"))


@dataclass(frozen=True)
class ModelOptions:
    max_iter: int = 20
    max_depth: int = 4
    seed: int = 7


def _model(options: ModelOptions) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=options.max_iter,
                     maxDepth=options.max_depth, seed=options.seed)])


def origins_between(first: dt.date, last: dt.date, step_weeks: int) -> list[dt.date]:
    if first.isoweekday() != 7:
        raise ValueError("origins must be Sundays")
    out, o = [], first
    while o <= last:
        out.append(o)
        o += dt.timedelta(days=7 * step_weeks)
    return out


def zone_demand_backtest(spark: SparkSession, fact: DataFrame, first_origin: dt.date = dt.date(2024, 1, 7),
                         last_origin: dt.date = dt.date(2025, 12, 21), refit_weeks: int = 13,
                         options: ModelOptions = ModelOptions(), store: TableStore | None = None) -> DataFrame:
    """Per weekly origin: cells, actual trips, both forecasts' totals and mean absolute errors.

    The model is fitted again every `refit_weeks` weeks, on weeks before the fit only, and scores
    every week until the next fit. The feature table is written once to the shared folder and every
    fit and score reads it, so the trips are aggregated once.
    """
    store = store or TableStore(spark)
    features = spark.read.parquet(store.write("zone_hour_features", cell_features(weekly_cells(fact))))
    first_week = features.agg(F.min("target_week")).first()[0]
    if first_week is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    trainable_from = first_week + dt.timedelta(days=7 * HISTORY_WEEKS)
    week = F.col("target_week")
    rows = []
    for fit_at in origins_between(first_origin, last_origin, refit_weeks):
        train = features.where(F.col("warm") & (week >= C.date_literal(trainable_from)) & (week < C.date_literal(fit_at)))
        train_rows = train.count()
        if train_rows == 0:
            continue
        origins = origins_between(fit_at, min(last_origin, fit_at + dt.timedelta(days=7 * (refit_weeks - 1))), 1)
        test = features.where(week.between(C.date_literal(fit_at), C.date_literal(origins[-1])))
        warm = _model(options).fit(train).transform(test.where(F.col("warm"))).withColumn(
            "forecast", F.greatest(F.col("prediction"), F.lit(0.0))).drop("features", "prediction")
        scored = warm.unionByName(test.where(~F.col("warm")).withColumn("forecast", F.lit(0.0)))
        # One row per week of the block.
        found = {r["target_week"]: r for r in scored.groupBy("target_week").agg(
            F.count_distinct("zone_id").alias("zones"), F.sum("label").alias("actual"),
            F.sum("baseline").alias("baseline_total"), F.sum("forecast").alias("model_total"),
            F.sum(F.abs(F.col("label") - F.col("baseline"))).alias("baseline_err"),
            F.sum(F.abs(F.col("label") - F.col("forecast"))).alias("model_err")).collect()}
        for origin in origins:
            r = found.get(origin)
            cells = r["zones"] * 168 if r else 0
            rows.append((origin, cells, int(r["actual"] or 0) if r else 0, float(r["baseline_total"] or 0.0) if r else 0.0,
                         float(r["model_total"] or 0.0) if r else 0.0, r["baseline_err"] / cells if cells else None,
                         r["model_err"] / cells if cells else None, train_rows))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


RESULT_SCHEMA = ("origin date, cells bigint, actual_trips bigint, baseline_forecast_trips double, "
                 "model_forecast_trips double, baseline_mae double, model_mae double, train_rows bigint")
