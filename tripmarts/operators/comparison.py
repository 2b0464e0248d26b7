"""What a change to the data or the rules does to the figures of the marts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

MART_KEYS = {
    "market_overview": ("pickup_month", "borough", "operator"),
    "fare_positioning": ("pickup_month", "operator"),
    "hourly_demand": ("zone_id", "day_of_week", "pickup_hour"),
    "market_concentration": ("pickup_year",),
    "zone_opportunity": ("zone_id",),
}

TOLERANCE = 1e-9
"""Part of the larger value by which two doubles may differ and still be the same figure."""


def changed_figures(mart: str, keys: tuple[str, ...], old: DataFrame, new: DataFrame) -> DataFrame:
    """Measures of one mart that differ between two builds; a row that a build lacks has only NULLs there.

    Rows of both builds meet by grouping, so NULL keys match. Measures are the numeric columns besides the keys.
    """
    measures = [f.name for f in old.schema if isinstance(f.dataType, NumericType) and f.name not in keys]

    def side(build: DataFrame, name: str) -> DataFrame:
        return build.select(*keys, F.lit(name).alias("_build"), *measures)

    def value(measure: str, build: str) -> F.Column:
        return F.max(F.when(F.col("_build") == build, F.col(measure)))

    both = side(old, "old").unionByName(side(new, "new")).groupBy(*keys).agg(
        *[value(m, build).alias(f"{build}_{m}") for m in measures for build in ("old", "new")])

    def differs(measure: str) -> F.Column:
        a, b = F.col(f"old_{measure}"), F.col(f"new_{measure}")
        if dict(old.dtypes)[measure] not in ("double", "float"):
            return ~a.eqNullSafe(b)
        return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    figures = F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"old_{m}").cast("double").alias("old_value"), F.col(f"new_{m}").cast("double").alias("new_value"),
        differs(m).alias("differs")) for m in measures])
    row_key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (both.select(F.lit(mart).alias("mart"), row_key.alias("row_key"), F.inline(figures))
            .where("differs").drop("differs"))


def compare_builds(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Every figure of the five marts that differs between two builds, with its value in each."""
    return reduce(DataFrame.unionByName, [changed_figures(mart, keys, old[mart], new[mart]) for mart, keys in MART_KEYS.items()])
