"""Staging: type, validate, window and identify the raw trip feeds.

Both feeds end in one shared 18-column staged shape. Every step is a narrow, per-row transform,
so staging adds no shuffle; the validity rules are plain comparisons on source columns, which
Catalyst pushes into the Parquet scan as row-group filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, TimestampNTZType

from tripmarts import config
from tripmarts.config import Window
from tripmarts.functions import columns as C

# Taxi source column -> (staged name, type). passenger_count is rounded half to even first.
TAXI_TYPING = (
    ("VendorID", "vendor_id", IntegerType()),
    ("tpep_pickup_datetime", "pickup_at", TimestampNTZType()),
    ("tpep_dropoff_datetime", "dropoff_at", TimestampNTZType()),
    ("PULocationID", "pickup_zone_id", IntegerType()),
    ("DOLocationID", "dropoff_zone_id", IntegerType()),
    ("passenger_count", "passenger_count", IntegerType()),
    ("payment_type", "payment_type", IntegerType()),
    ("trip_distance", "trip_miles", DoubleType()),
    ("fare_amount", "fare_amount", DoubleType()),
    ("tip_amount", "tip_amount", DoubleType()),
    ("tolls_amount", "tolls_amount", DoubleType()),
    ("total_amount", "total_amount", DoubleType()),
    ("source_file", "source_file", StringType()),
    ("source_row_number", "source_row_number", LongType()),
)

# App source column -> (staged name, type).
APP_TYPING = (
    ("hvfhs_license_num", "hvfhs_license_num", StringType()),
    ("pickup_datetime", "pickup_at", TimestampNTZType()),
    ("dropoff_datetime", "dropoff_at", TimestampNTZType()),
    ("PULocationID", "pickup_zone_id", IntegerType()),
    ("DOLocationID", "dropoff_zone_id", IntegerType()),
    ("trip_miles", "trip_miles", DoubleType()),
    ("base_passenger_fare", "fare_amount", DoubleType()),
    ("tolls", "tolls_amount", DoubleType()),
    ("sales_tax", "sales_tax", DoubleType()),
    ("congestion_surcharge", "congestion_surcharge", DoubleType()),
    ("airport_fee", "airport_fee", DoubleType()),
    ("tips", "tip_amount", DoubleType()),
    ("driver_pay", "driver_pay", DoubleType()),
    ("source_file", "source_file", StringType()),
    ("source_row_number", "source_row_number", LongType()),
)

# Source columns that typing reads from each feed, without the lineage of the rows.
TAXI_SOURCE_COLUMNS = tuple(source for source, _, _ in TAXI_TYPING[:-2])
APP_SOURCE_COLUMNS = tuple(source for source, _, _ in APP_TYPING[:-2])

# The shared staged shape of both feeds, in output order.
STAGED_COLUMNS = (
    ("trip_id", StringType()),
    ("service_type", StringType()),
    ("operator", StringType()),
    ("service_category", StringType()),
    ("vendor_id", IntegerType()),
    ("pickup_at", TimestampNTZType()),
    ("dropoff_at", TimestampNTZType()),
    ("pickup_zone_id", IntegerType()),
    ("dropoff_zone_id", IntegerType()),
    ("passenger_count", IntegerType()),
    ("payment_type", IntegerType()),
    ("trip_miles", DoubleType()),
    ("fare_amount", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("total_amount", DoubleType()),
    ("driver_pay", DoubleType()),
    ("trip_minutes", DoubleType()),
)
STAGED_NAMES = tuple(n for n, _ in STAGED_COLUMNS)

# Rejection rules in the order they are tested; the first failing one names the rejection.
REJECTION_RULES = ("missing_pickup", "bad_times", "bad_zone", "bad_distance", "bad_fare", "bad_total",
                   "outside_window")


def _typed_column(df: DataFrame, source: str, target: str, dtype: DataType) -> Column:
    current = df.schema[source].dataType
    if source == "passenger_count" and current != dtype:
        return C.rounded_int(source, source).alias(target)
    if current == dtype:
        return F.col(source).alias(target)
    return C.strict_cast(source, dtype, source).alias(target)


def _type(df: DataFrame, typing) -> DataFrame:
    return df.select(*[_typed_column(df, s, t, d) for s, t, d in typing])


def type_taxi_trips(raw: DataFrame) -> DataFrame:
    """Rename and strictly cast the twelve used taxi columns and the two lineage columns."""
    return _type(raw, TAXI_TYPING)


def type_app_trips(raw: DataFrame) -> DataFrame:
    """Rename and strictly cast the thirteen used app columns and the two lineage columns."""
    return _type(raw, APP_TYPING)


def _rule_failures(with_total: bool, window: Window) -> list[tuple[str, Column]]:
    pickup, dropoff = F.col("pickup_at"), F.col("dropoff_at")
    pu, do = F.col("pickup_zone_id"), F.col("dropoff_zone_id")
    miles, fare, total = F.col("trip_miles"), F.col("fare_amount"), F.col("total_amount")
    zone_ok = (pu.isNotNull() & do.isNotNull()
               & pu.between(config.ZONE_ID_MIN, config.ZONE_ID_MAX)
               & do.between(config.ZONE_ID_MIN, config.ZONE_ID_MAX))
    rules = [
        ("missing_pickup", pickup.isNull()),
        ("bad_times", dropoff.isNull() | (dropoff <= pickup)),
        ("bad_zone", ~zone_ok),
        ("bad_distance", miles.isNull() | ~miles.between(config.MILES_MIN, config.MILES_MAX)),
        ("bad_fare", fare.isNull() | (fare < 0)),
    ]
    if with_total:
        rules.append(("bad_total", total.isNull() | (total < 0)))
    rules.append(("outside_window", ~in_window(pickup, window)))
    return rules


def in_window(ts: Column, window: Window = Window()) -> Column:
    """start <= ts < end on zone-less times; NULL is outside."""
    return (ts >= C.ntz_literal(window.start)) & (ts < C.ntz_literal(window.end))


def validity(with_total: bool, window: Window = Window()) -> Column:
    """Conjunction of the staging rules over typed columns; a NULL tested value fails its rule.

    Written as a plain conjunction of null checks and bounds so that each term reaches the scan.
    """
    pickup, dropoff = F.col("pickup_at"), F.col("dropoff_at")
    terms = [
        pickup.isNotNull(),
        dropoff.isNotNull(),
        dropoff > pickup,
        F.col("pickup_zone_id").isNotNull(),
        F.col("dropoff_zone_id").isNotNull(),
        F.col("pickup_zone_id").between(config.ZONE_ID_MIN, config.ZONE_ID_MAX),
        F.col("dropoff_zone_id").between(config.ZONE_ID_MIN, config.ZONE_ID_MAX),
        F.col("trip_miles").isNotNull(),
        F.col("trip_miles").between(config.MILES_MIN, config.MILES_MAX),
        F.col("fare_amount").isNotNull(),
        F.col("fare_amount") >= 0,
    ]
    if with_total:
        terms += [F.col("total_amount").isNotNull(), F.col("total_amount") >= 0]
    terms.append(in_window(pickup, window))
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return out


def rejection_reason(with_total: bool, window: Window = Window()) -> Column:
    """Name of the first staging rule a typed row breaks, or NULL for a row staging keeps."""
    expr = None
    for name, failed in _rule_failures(with_total, window):
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def valid_taxi_trips(typed: DataFrame, window: Window = Window()) -> DataFrame:
    return typed.where(validity(True, window))


def valid_app_trips(typed: DataFrame, window: Window = Window()) -> DataFrame:
    return typed.where(validity(False, window))


def valid_app_requests(raw: DataFrame, window: Window = Window()) -> DataFrame:
    """Operator, pickup zone, request and pickup of the app rows that staging keeps."""
    typed = _type(raw, (*APP_TYPING, ("request_datetime", "request_at", TimestampNTZType())))
    return valid_app_trips(typed, window).select(C.decode_operator("hvfhs_license_num").alias("operator"), "pickup_zone_id",
                                                 "request_at", "pickup_at")


def analysis_window(df: DataFrame, pickup_column: str, window: Window = Window()) -> DataFrame:
    """Rows whose pickup lies in the half-open window; NULL pickups drop out."""
    return df.where(in_window(F.col(pickup_column), window))


def stage_taxi_trips(raw: DataFrame, window: Window = Window()) -> DataFrame:
    """Taxi rows that pass validation and the window, in the shared staged shape."""
    valid = valid_taxi_trips(type_taxi_trips(raw), window)
    return valid.select(
        C.trip_id(config.TAXI_SERVICE_TYPE, "source_file", "source_row_number").alias("trip_id"),
        F.lit(config.TAXI_SERVICE_TYPE).alias("service_type"),
        F.lit(config.TAXI_OPERATOR).alias("operator"),
        F.lit(config.TAXI_CATEGORY).alias("service_category"),
        "vendor_id", "pickup_at", "dropoff_at", "pickup_zone_id", "dropoff_zone_id",
        "passenger_count", "payment_type", "trip_miles", "fare_amount", "tip_amount",
        "tolls_amount", "total_amount",
        F.lit(None).cast("double").alias("driver_pay"),
        C.trip_minutes("pickup_at", "dropoff_at").alias("trip_minutes"),
    )


def stage_app_trips(raw: DataFrame, window: Window = Window()) -> DataFrame:
    """App rows that pass validation and the window, priced and decoded, in the staged shape."""
    valid = valid_app_trips(type_app_trips(raw), window)
    return valid.select(
        C.trip_id(config.APP_SERVICE_TYPE, "source_file", "source_row_number").alias("trip_id"),
        F.lit(config.APP_SERVICE_TYPE).alias("service_type"),
        C.decode_operator("hvfhs_license_num").alias("operator"),
        F.lit(config.APP_CATEGORY).alias("service_category"),
        F.lit(None).cast("int").alias("vendor_id"),
        "pickup_at", "dropoff_at", "pickup_zone_id", "dropoff_zone_id",
        F.lit(None).cast("int").alias("passenger_count"),
        F.lit(None).cast("int").alias("payment_type"),
        "trip_miles", "fare_amount", "tip_amount", "tolls_amount",
        C.app_total_amount().alias("total_amount"),
        "driver_pay",
        C.trip_minutes("pickup_at", "dropoff_at").alias("trip_minutes"),
    )


def rejected_trips(raw: DataFrame, feed: str, window: Window = Window()) -> DataFrame:
    """Every raw row staging drops, with the first rule it breaks."""
    if feed == config.TAXI_SERVICE_TYPE:
        typed, with_total = type_taxi_trips(raw), True
    elif feed == config.APP_SERVICE_TYPE:
        typed, with_total = type_app_trips(raw), False
    else:
        raise ValueError(f"unknown feed {feed!r}")
    return (typed
            .select(F.lit(feed).alias("feed"), "source_file", "source_row_number", "pickup_at",
                    rejection_reason(with_total, window).alias("reason"))
            .where(F.col("reason").isNotNull()))
