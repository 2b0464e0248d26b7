"""Small raw trip tables built inside the tests, with the column types of the landed feeds.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

TAXI_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, source_file string, "
    "source_row_number bigint")

APP_SCHEMA = (
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
    "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_miles double, trip_time bigint, "
    "base_passenger_fare double, tolls double, bcf double, sales_tax double, congestion_surcharge double, "
    "airport_fee double, tips double, driver_pay double, shared_request_flag string, shared_match_flag string, "
    "access_a_ride_flag string, wav_request_flag string, wav_match_flag string, source_file string, "
    "source_row_number bigint")

ZONE_SCHEMA = "LocationID int, Borough string, Zone string, service_zone string"

T0 = dt.datetime(2024, 5, 6, 8, 0, 0)


def taxi_row(n, pickup=T0, dropoff=None, pu=48, do=79, miles=2.0, fare=10.0, total=12.0, tip=1.0,
             passengers=1.0, source_file="yellow_tripdata_2024-05.parquet"):
    dropoff = dropoff if dropoff is not None or pickup is None else pickup + dt.timedelta(minutes=10)
    return (1, pickup, dropoff, passengers, miles, 1.0, "N", pu, do, 1, fare, 0.0, 0.5, tip, 0.0, 1.0, total,
            2.5, 0.0, source_file, n)


def app_row(n, pickup=T0, dropoff=None, pu=48, do=79, miles=2.0, fare=10.0, licence="HV0003", tolls=0.0,
            sales_tax=0.0, congestion=0.0, airport_fee=0.0, tips=0.0, driver_pay=7.0,
            source_file="fhvhv_tripdata_2024-05.parquet"):
    dropoff = dropoff if dropoff is not None or pickup is None else pickup + dt.timedelta(minutes=10)
    return (licence, "B00001", None, pickup, None, pickup, dropoff, pu, do, miles, 600, fare, tolls, 0.0,
            sales_tax, congestion, airport_fee, tips, driver_pay, "N", "N", "N", "N", "N", source_file, n)


def zones_rows(ids=(1, 10, 20, 30, 48, 79, 132, 138, 265)):
    return [(i, "Northmoor" if i != 265 else None, f"Zone {i}", "Core Zone") for i in ids]


def frames(spark, taxi=(), app=(), zones=None):
    from tripmarts.sources.tables import RawSources
    return RawSources(spark.createDataFrame(list(taxi), TAXI_SCHEMA), spark.createDataFrame(list(app), APP_SCHEMA),
                      spark.createDataFrame(zones_rows() if zones is None else list(zones), ZONE_SCHEMA))
