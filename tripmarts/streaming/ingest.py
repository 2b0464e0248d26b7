"""Structured Streaming jobs over landing folders of monthly trip files.

Files are picked up as they appear (oldest first); each micro-batch is staged with the batch
rules, so the streamed result equals the batch result over the same files. Progress lives in a
checkpoint folder: a stopped query restarts where it left off, with the file sink and the
batch-keyed update log making every batch land exactly once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmarts.config import Window
from tripmarts.operators import staging


@dataclass(frozen=True)
class Landing:
    """Landing folders of both feeds and the raw schemas their files carry."""

    taxi_dir: str
    app_dir: str
    taxi_schema: StructType
    app_schema: StructType


MAX_FILE_AGE = "36500d"
"""A file whose time is this much older than the newest one seen would be skipped; moved and copied
files keep old times, so no landing delay may reach it."""

STATE_PARTITIONS = 12
"""Most partitions of the running counts. Every batch stores each of them anew, and what they hold is bounded by
zones and hours, so more partitions for more trips would only slow the batches down."""


def file_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
            .parquet(folder))


def staged_stream(spark: SparkSession, landing: Landing, window: Window = Window(),
                  max_files_per_trigger: int = 1) -> DataFrame:
    """Both feeds as one stream of staged trips in the shared 18-column shape."""
    taxi = staging.stage_taxi_trips(file_stream(spark, landing.taxi_dir, landing.taxi_schema, max_files_per_trigger),
                                    window)
    app = staging.stage_app_trips(file_stream(spark, landing.app_dir, landing.app_schema, max_files_per_trigger),
                                  window)
    return taxi.unionByName(app)


def start_trip_ingest(spark: SparkSession, landing: Landing, sink_dir: str, checkpoint_dir: str,
                      window: Window = Window(), max_files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Appends staged trips of every arriving file to a Parquet sink, exactly once."""
    writer = (staged_stream(spark, landing, window, max_files_per_trigger).writeStream
              .format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def zone_hour_counts(staged: DataFrame) -> DataFrame:
    """Trips and fare sum per pickup zone and zone-less pickup hour."""
    # Truncating the time itself would pass through the session's zone and its clock changes.
    hour = F.to_date("pickup_at").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("pickup_at"))
    return staged.groupBy("pickup_zone_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum"))


def _committed_updates(spark: SparkSession, updates_dir: str, batch: str = "*") -> dict[str, str]:
    """The first committed attempt of each batch, by the name of the batch's folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{updates_dir}/batch_id={batch}/attempt=*/_SUCCESS")
    marks = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    found: dict[str, str] = {}
    for attempt in sorted(m.getPath().getParent().toString() for m in marks):
        found.setdefault(attempt.rsplit("/", 2)[-2], attempt)
    return found


def _update_writer(updates_dir: str):
    """Writes each attempt at a batch to a folder of its own, so one stopped midway is not in the way."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if not _committed_updates(batch.sparkSession, updates_dir, str(batch_id)):
            batch.write.mode("errorifexists").parquet(f"{updates_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def start_zone_hour_counts(spark: SparkSession, landing: Landing, updates_dir: str, checkpoint_dir: str,
                           window: Window = Window(), max_files_per_trigger: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Running counts per zone and hour, emitted as updated rows per micro-batch.

    No watermark: late rows are always accepted, and the state holds one row per zone and hour
    of the analysis window (at most 265 x 24 x days). Each batch's updated rows are written
    under their batch id; a replayed batch finds its committed folder and writes nothing.
    """
    counts = zone_hour_counts(staged_stream(spark, landing, window, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_update_writer(updates_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), STATE_PARTITIONS)))
    try:
        return writer.start()  # the query keeps the settings it was started with
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def current_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest count of every zone and hour across the committed updates."""
    committed = list(_committed_updates(spark, updates_dir).values())
    log = spark.read.option("basePath", updates_dir).parquet(*committed)
    latest = log.groupBy("pickup_zone_id", "hour_start").agg(
        F.max_by(F.struct("trips", "fare_sum"), "batch_id").alias("v"))
    return latest.select("pickup_zone_id", "hour_start", F.col("v.trips").cast("bigint").alias("trips"),
                         F.col("v.fare_sum").alias("fare_sum"))
