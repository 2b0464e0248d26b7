"""Raw relations read from a folder of Parquet tables, one `<name>.parquet` per relation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TAXI = "yellow_trips"
APP = "fhvhv_trips"
ZONES = "taxi_zones"
LANDED = "landed_files"
LOADS = "load_runs"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


@dataclass
class RawSources:
    """The three raw inputs of a warehouse build."""

    taxi: DataFrame
    app: DataFrame
    zones: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> RawSources:
        return cls(read_table(spark, source_dir, TAXI), read_table(spark, source_dir, APP),
                   read_table(spark, source_dir, ZONES))
