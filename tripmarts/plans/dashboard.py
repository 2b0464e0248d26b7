"""Dashboard datasets: the six published relations, their gate and their export.

The datasets are read from stored marts, never from the fact, except the one-row summary. The
gate runs before anything is written; a failed rule raises and leaves the target untouched.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.operators import cells
from tripmarts.sources import contracts
from tripmarts.sources.contracts import SortKey

DATASETS = ("summary", "market", "zones", "fares", "hourly", "metadata")

# Publication order of each dataset; NULLs last in every term.
PUBLICATION_ORDER = {
    "summary": (),
    "market": (SortKey("pickup_month"), SortKey("borough"), SortKey("operator")),
    "zones": (SortKey("opportunity_score", descending=True), SortKey("zone_name")),
    "fares": (SortKey("pickup_month"), SortKey("operator")),
    "hourly": (SortKey("zone_id"), SortKey("day_of_week"), SortKey("pickup_hour")),
    "metadata": (),
}

GRAIN_KEYS = {"market": "market_grain_key", "fares": "fare_grain_key", "hourly": "demand_grain_key"}


class PublishBlocked(RuntimeError):
    """The publication gate found a violation; nothing was written."""


def load_provenance(load_runs: DataFrame, taxi: DataFrame, app: DataFrame) -> DataFrame:
    """The current load record (latest load time, then largest id) with all raw trip rows."""
    current = (load_runs.where(F.col("loaded_at_utc").isNotNull())
               .agg(F.max(F.struct("loaded_at_utc", "load_id", "data_mode", "source_file_count")).alias("r"))
               .select(F.col("r.data_mode").alias("source_mode"), F.col("r.loaded_at_utc").alias("loaded_at"),
                       F.col("r.source_file_count").alias("source_file_count"),
                       F.lit(None).cast("bigint").alias("row_count")))
    raw = (taxi.agg(F.count(F.lit(1)).alias("n")).unionByName(app.agg(F.count(F.lit(1)).alias("n")))
           .agg(F.sum("n").cast("bigint").alias("row_count"))
           .select(F.lit(None).cast("string").alias("source_mode"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                   F.lit(None).cast("int").alias("source_file_count"), "row_count"))
    # Two one-row parts: the record row has no count and the count row has no record fields.
    both = current.withColumn("_record", F.lit(True)).unionByName(raw.withColumn("_record", F.lit(False)))
    return both.agg(
        F.max_by("source_mode", "_record").alias("source_mode"),
        F.max_by("loaded_at", "_record").alias("loaded_at"),
        F.max_by("source_file_count", "_record").cast("int").alias("source_file_count"),
        F.max("row_count").alias("row_count"))


def provenance_rollup(load_runs: DataFrame) -> DataFrame:
    """Modes seen, latest load time, distinct loads and total raw rows over the load history."""
    distinct = load_runs.dropDuplicates()
    return distinct.agg(
        F.sort_array(F.collect_set("data_mode")).alias("modes"),
        F.max("loaded_at_utc").alias("latest_loaded_at"),
        F.count(F.lit(1)).alias("loads"),
        F.coalesce(F.sum(F.coalesce("raw_row_count", F.lit(0))), F.lit(0)).cast("bigint").alias("total_raw_rows"))


def datasets(tables, trip_cells: DataFrame, provenance: DataFrame) -> dict[str, DataFrame]:
    """The six datasets: marts without grain keys, the summary (from the build's trip cells)
    and the load record."""
    out = {
        "summary": cells.trip_summary(trip_cells),
        "market": tables["market_overview"].drop(GRAIN_KEYS["market"]),
        "zones": tables["zone_opportunity"],
        "fares": tables["fare_positioning"].drop(GRAIN_KEYS["fares"]),
        "hourly": tables["hourly_demand"].drop(GRAIN_KEYS["hourly"]),
        "metadata": provenance,
    }
    return out


def ordered_extract(name: str, df: DataFrame) -> DataFrame:
    """A dataset with its 1-based publication position, for consumers that need the order."""
    from pyspark.sql import Window
    order = PUBLICATION_ORDER[name]
    cols = []
    for key in order:
        c = F.col(key.column)
        cols.append(c.desc_nulls_last() if key.descending else c.asc_nulls_last())
    cols += [F.col(c).asc_nulls_last() for c in df.columns if c not in {k.column for k in order}]
    # Published marts are bounded (zones x hours at most), so one ordered partition is cheap.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*cols)))


def check_publishable(found: dict[str, DataFrame | None]) -> DataFrame:
    """Gate rules: presence and non-emptiness of all six datasets, score and share ranges."""
    spark = next(df for df in found.values() if df is not None).sparkSession
    frames = []
    for name in DATASETS:
        df = found.get(name)
        if df is None:
            frames.append(spark.createDataFrame([("present", name, 1), ("non_empty", name, 1)],
                                                "rule string, dataset string, violations bigint"))
            continue
        aggs = [F.count(F.lit(1)).alias("rows")]
        if name == "zones":
            s = F.col("opportunity_score")
            aggs.append(F.count_if((s < 0) | (s > 100)).alias("score_range"))
        if name == "market":
            s = F.col("completed_trip_share")
            aggs.append(F.count_if((s < 0) | (s > 1)).alias("share_range"))
        counted = df.agg(*aggs)
        rules = [F.struct(F.lit("present").alias("rule"), F.lit(0).cast("bigint").alias("violations")),
                 F.struct(F.lit("non_empty").alias("rule"),
                          F.when(F.col("rows") == 0, 1).otherwise(0).cast("bigint").alias("violations"))]
        for extra in ("score_range", "share_range"):
            if extra in counted.columns:
                rules.append(F.struct(F.lit(extra).alias("rule"), F.col(extra).cast("bigint").alias("violations")))
        frames.append(counted.select(F.inline(F.array(*rules))).select("rule", F.lit(name).alias("dataset"),
                                                                       "violations"))
    gate = reduce(lambda a, b: a.unionByName(b), frames)
    return gate.withColumn("passed", F.col("violations") == 0)


@dataclass
class ExportResult:
    folder: str
    manifest: DataFrame


def export_dashboard(spark: SparkSession, found: dict[str, DataFrame], folder: str,
                     version: str = config.CONTRACT_VERSION) -> ExportResult:
    """Validates all six datasets, then writes one envelope per dataset into `folder`."""
    gate = check_publishable(found).collect()
    failed = [(r["rule"], r["dataset"], r["violations"]) for r in gate if not r["passed"]]
    if failed:
        raise PublishBlocked(f"publication gate failed: {failed}")
    docs = {name: contracts.envelope(found[name], PUBLICATION_ORDER[name], version) for name in DATASETS}

    def write(name: str) -> int:
        doc = docs[name].persist()
        try:
            contracts.write_envelope(doc, f"{folder}/{name}.json")
            return doc.select("row_count").first()[0]
        finally:
            doc.unpersist()

    # The six envelopes are independent jobs; they are submitted together.
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        counts = dict(zip(DATASETS, pool.map(write, DATASETS)))
    return ExportResult(folder, contracts.manifest(spark, counts, version))
