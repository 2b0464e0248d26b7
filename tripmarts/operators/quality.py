"""Data checks over every layer of the warehouse.

Each check returns its violations as a DataFrame; an empty (or zero-count) result passes.
Row checks on one table are fused into a single aggregation, so a table is scanned once for all
its not-null checks. Orphan checks anti-join against dimensions whose size is bounded by
construction and pre-aggregate orphans by value before counting them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts import config
from tripmarts.functions.joins import bounded_broadcast

SAMPLE_ONLY = "sample_only"

# Declared not-null columns of the dimensions and marts.
MART_NOT_NULL = (
    ("dim_zone", "zone_id"), ("dim_zone", "borough"),
    ("dim_service", "service_key"), ("dim_service", "operator"),
    ("dim_date", "date_key"),
    ("fct_trips", "trip_id"),
    ("market_overview", "market_grain_key"), ("market_overview", "completed_trip_share"),
    ("fare_positioning", "fare_grain_key"), ("fare_positioning", "avg_observed_fare"),
    ("hourly_demand", "demand_grain_key"),
    ("market_concentration", "pickup_year"), ("market_concentration", "completed_trip_hhi"),
    ("zone_opportunity", "zone_id"), ("zone_opportunity", "opportunity_score"),
)

# Declared not-null columns of staging and intermediate layers.
LAYER_NOT_NULL = (
    ("stage_taxi_trips", "trip_id"), ("stage_taxi_trips", "pickup_zone_id"), ("stage_taxi_trips", "trip_minutes"),
    ("stage_app_trips", "trip_id"), ("stage_app_trips", "pickup_zone_id"), ("stage_app_trips", "total_amount"),
    ("taxi_zones", "zone_id"), ("taxi_zones", "borough"),
    ("load_metadata", "loaded_at_utc"),
    ("conformed_trips", "trip_id"),
    ("zone_yearly_metrics", "zone_id"), ("zone_yearly_metrics", "completed_trips"),
)

# Declared unique columns of the dimensions and marts.
MART_UNIQUE = (
    ("dim_zone", "zone_id"), ("dim_service", "service_key"), ("dim_date", "date_key"),
    ("fct_trips", "trip_id"), ("market_overview", "market_grain_key"),
    ("fare_positioning", "fare_grain_key"), ("hourly_demand", "demand_grain_key"),
    ("market_concentration", "pickup_year"), ("zone_opportunity", "zone_id"),
)

LAYER_UNIQUE = (
    ("stage_taxi_trips", "trip_id"), ("stage_app_trips", "trip_id"), ("taxi_zones", "zone_id"),
    ("conformed_trips", "trip_id"),
)

# Trip-key checks are costly on full data (a shuffle of every trip id) and are tagged.
TRIP_KEY_TABLES = ("stage_taxi_trips", "stage_app_trips", "conformed_trips", "fct_trips")

# (check name, table, column, accepted values).
ACCEPTED_VALUES = (
    ("taxi_operator", "stage_taxi_trips", "operator", (config.TAXI_OPERATOR,)),
    ("app_operator", "stage_app_trips", "operator", config.APP_OPERATORS),
    ("service_category", "conformed_trips", "service_category", config.SERVICE_CATEGORIES),
    ("pickup_hour", "conformed_trips", "pickup_hour", tuple(range(24))),
    ("data_mode", "load_runs", "data_mode", config.LOAD_MODES),
)

# (child table, child column, parent table, parent key).
RELATIONSHIPS = (
    ("fct_trips", "service_key", "dim_service", "service_key"),
    ("fct_trips", "pickup_zone_id", "dim_zone", "zone_id"),
    ("fct_trips", "date_key", "dim_date", "date_key"),
    ("hourly_demand", "zone_id", "dim_zone", "zone_id"),
)

# Proven row bounds of the parents: zone ids 1..265, one service row per operator name,
# one calendar row per day of a window of at most a century.
PARENT_ROW_BOUNDS = {"dim_zone": 265, "dim_service": len(config.ALL_OPERATORS), "dim_date": 36_600}


def tag_of(table: str, column: str) -> str | None:
    return SAMPLE_ONLY if (table in TRIP_KEY_TABLES and column == "trip_id") else None


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: table_name, column_name, violating_rows; one scan for all columns."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.unpivot([], columns, "column_name", "violating_rows")
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name",
                          F.col("violating_rows").cast("bigint").alias("violating_rows"))


def check_not_null(tables: Mapping[str, DataFrame], declared=MART_NOT_NULL) -> DataFrame:
    """NULL counts of every declared not-null column, zero counts included."""
    by_table: dict[str, list[str]] = {}
    for t, c in declared:
        by_table.setdefault(t, []).append(c)
    return _union([null_counts(t, tables[t], cols) for t, cols in by_table.items()])


def check_unique(tables: Mapping[str, DataFrame], declared=MART_UNIQUE) -> DataFrame:
    """Repeated non-NULL values of every declared unique column, found with one shuffle.

    All declared columns become (table, column, value-as-text) rows of one relation, which is
    counted once; keys are integers, dates or text, so distinct values keep distinct texts.
    """
    values = _union([tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                      F.col(c).cast("string").alias("value"))
                     for t, c in declared if t in tables])
    return (values.where(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unaccepted_values(check_name: str, df: DataFrame, column: str, accepted) -> DataFrame:
    """Values outside the accepted list (exact match, NULL ignored) with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(accepted))).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(check_name).alias("check_name"), F.col(column).cast("string").alias("value"), "rows"))


def check_accepted_values(tables: Mapping[str, DataFrame], declared=ACCEPTED_VALUES) -> DataFrame:
    return _union([unaccepted_values(n, tables[t], c, vals) for n, t, c, vals in declared])


def check_relationships(tables: Mapping[str, DataFrame], declared=RELATIONSHIPS) -> DataFrame:
    """Orphan counts of every declared reference, one scan per child table.

    All references of one child are resolved in the same pass: each parent's keys are broadcast
    (parents are dimensions of bounded size), orphan references are emitted as (check, value)
    pairs, collapsed per value, then counted per check. Checks without orphans report zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    frames = []
    by_child: dict[str, list[tuple[int, tuple]]] = {}
    for i, rel in enumerate(declared):
        by_child.setdefault(rel[0], []).append((i, rel))
    for child_table, rels in by_child.items():
        df = tables[child_table].select(*[F.col(rel[1]).alias(f"_v{i}") for i, rel in rels])
        for i, (_, _, pt, pk) in rels:
            keys = tables[pt].select(F.col(pk).alias(f"_k{i}")).distinct()
            df = df.join(bounded_broadcast(keys, PARENT_ROW_BOUNDS.get(pt, 10**9)),
                         F.col(f"_v{i}") == F.col(f"_k{i}"), "left")
        refs = F.array(*[F.when(F.col(f"_v{i}").isNotNull() & F.col(f"_k{i}").isNull(),
                                F.struct(F.lit(i).alias("check"), F.col(f"_v{i}").cast("string").alias("value")))
                         for i, _ in rels])
        orphan_refs = df.select(F.explode(F.filter(refs, lambda r: r.isNotNull())).alias("o"))
        frames.append(orphan_refs.groupBy("o.check", "o.value").agg(F.count(F.lit(1)).alias("n")))
    per_value = _union(frames)
    per_check = per_value.groupBy("check").agg(F.sum("n").alias("violating_rows"),
                                               F.count(F.lit(1)).alias("orphan_values"))
    listed = spark.createDataFrame([(i, ct, cc, pt) for i, (ct, cc, pt, _) in enumerate(declared)],
                                   "check int, child_table string, child_column string, parent_table string")
    # One row per declared reference at most.
    return (listed.join(F.broadcast(per_check), "check", "left")
            .select("child_table", "child_column", "parent_table",
                    F.coalesce("violating_rows", F.lit(0)).cast("bigint").alias("violating_rows"),
                    F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values")))


def check_row_counts(conformed: DataFrame, fact: DataFrame) -> DataFrame:
    """One row with both counts when they differ, no row when equal."""
    counts = (conformed.agg(F.count(F.lit(1)).alias("conformed_rows"), F.lit(0).cast("bigint").alias("fact_rows"))
              .unionByName(fact.agg(F.lit(0).cast("bigint").alias("conformed_rows"),
                                    F.count(F.lit(1)).alias("fact_rows"))))
    totals = counts.agg(F.sum("conformed_rows").cast("bigint").alias("conformed_rows"),
                        F.sum("fact_rows").cast("bigint").alias("fact_rows"))
    return totals.where(F.col("conformed_rows") != F.col("fact_rows"))


def counts_differ(conformed_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """One row when a known conformed row count differs from the fact's count."""
    both = (conformed_rows.select(F.col("conformed_rows").cast("bigint"), F.lit(0).cast("bigint").alias("fact_rows"))
            .unionByName(fact.agg(F.lit(0).cast("bigint").alias("conformed_rows"), F.count(F.lit(1)).alias("fact_rows"))))
    totals = both.agg(F.sum("conformed_rows").cast("bigint").alias("conformed_rows"),
                      F.sum("fact_rows").cast("bigint").alias("fact_rows"))
    return totals.where(F.col("conformed_rows") != F.col("fact_rows"))


def check_ratio_reconciles(market: DataFrame, tolerance: float = config.CHECK_TOLERANCE) -> DataFrame:
    """Market rows whose stored ratios differ from numerator / denominator beyond tolerance."""
    pairs = (("avg_observed_fare", "observed_fare", "fare_trip_count"),
             ("fare_per_paid_mile", "observed_fare", "paid_miles"))
    ratios = F.array(*[F.struct(
        F.lit(ratio_name).alias("ratio"), F.col(ratio_name).cast("double").alias("stored"),
        F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")).alias("recomputed")) for ratio_name, num, den in pairs])
    return (market.select("pickup_month", "borough", "operator", F.inline(ratios))
            .where(F.abs(F.col("stored") - F.col("recomputed")) > tolerance))


def check_shares_sum(market: DataFrame, keys=("pickup_month", "borough"), share: str = "completed_trip_share",
                     tolerance: float = config.CHECK_TOLERANCE) -> DataFrame:
    """Groups whose shares do not total one within tolerance; NULL keys form groups."""
    return (market.groupBy(*keys).agg(F.sum(share).alias("share_total"))
            .where(F.abs(F.col("share_total") - F.lit(1.0)) > tolerance))


def check_score_bounds(zones: DataFrame, column: str = "opportunity_score", lo: float = 0.0,
                       hi: float = 100.0) -> DataFrame:
    c = F.col(column)
    return zones.where((c < lo) | (c > hi)).select("zone_id", column)


def check_non_negative(fares: DataFrame, columns=("avg_observed_fare", "fare_per_paid_mile")) -> DataFrame:
    cond = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in columns])
    return fares.where(cond).select("pickup_month", "operator", *columns)


@dataclass(frozen=True)
class Check:
    """One named check of the report: how to count its violations from the built tables."""

    table_name: str
    check_type: str
    column_name: str
    tag: str | None
    count: Callable[[Mapping[str, DataFrame]], DataFrame]
    needs: tuple[str, ...] = ()


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def declared_checks() -> list[Check]:
    """Every declared check of the warehouse; not-null and unique checks are fused elsewhere."""
    checks: list[Check] = []
    for n, t, c, vals in ACCEPTED_VALUES:
        checks.append(Check(t, "accepted_values", c, None,
                            lambda tb, n=n, t=t, c=c, vals=vals: unaccepted_values(n, tb[t], c, vals)
                            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")), (t,)))
    for ct, cc, pt, pk in RELATIONSHIPS:
        checks.append(Check(ct, "relationships", cc, None,
                            lambda tb, ct=ct, cc=cc, pt=pt, pk=pk: check_relationships(tb, ((ct, cc, pt, pk),))
                            .select(F.col("violating_rows").alias("violations")), (ct, pt)))
    checks += [
        Check("fct_trips", "row_count_preserved", "*", None,
              lambda tb: _count_rows(check_row_counts(tb["conformed_trips"], tb["fct_trips"])),
              ("conformed_trips", "fct_trips")),
        Check("market_overview", "ratio_reconciles", "avg_observed_fare,fare_per_paid_mile", None,
              lambda tb: _count_rows(check_ratio_reconciles(tb["market_overview"])), ("market_overview",)),
        Check("market_overview", "shares_sum_to_one", "completed_trip_share", None,
              lambda tb: _count_rows(check_shares_sum(tb["market_overview"])), ("market_overview",)),
        Check("zone_opportunity", "score_bounds", "opportunity_score", None,
              lambda tb: _count_rows(check_score_bounds(tb["zone_opportunity"])), ("zone_opportunity",)),
        Check("fare_positioning", "non_negative", "avg_observed_fare,fare_per_paid_mile", None,
              lambda tb: _count_rows(check_non_negative(tb["fare_positioning"])), ("fare_positioning",)),
    ]
    return checks


def quality_report(tables: Mapping[str, DataFrame], exclude_tags: tuple[str, ...] = (),
                   trip_checks: DataFrame | None = None, conformed_rows: DataFrame | None = None,
                   without: tuple[str, ...] = ()) -> DataFrame:
    """All declared checks as one table: table, check type, column, tag, violations, status.

    Checks carrying a tag in `exclude_tags` are left out (full-data builds skip the trip-key
    checks, which shuffle every trip id), as are checks of the tables named in `without`. Any
    other table that a check needs must be in `tables`, or KeyError is raised.
    When `trip_checks` is given (the trip-grain row checks already counted from the trip
    cells of a build), the not-null, accepted-value and orphan checks of the trip-grain tables
    are taken from it instead of scanning the trips again, and the ids of all trip-grain tables
    are counted once, in the conformed trips. `conformed_rows` (one row, column
    `conformed_rows`, e.g. the trip total of the cells) stands in for a count of the conformed
    trips in the row-count check, so only the fact is counted.
    """
    excluded = set(exclude_tags)
    from_cells = trip_checks is not None
    needed = {t for t, _ in LAYER_NOT_NULL + MART_NOT_NULL} | {n for chk in declared_checks() for n in chk.needs}
    unknown = sorted(needed - set(tables) - set(without))
    if unknown:
        raise KeyError(f"tables of declared checks are missing: {unknown}")

    def covered(table: str, kind: str) -> bool:
        return from_cells and table in TRIP_KEY_TABLES and kind in ("not_null", "accepted_values", "relationships")

    frames = []
    if from_cells:
        frames.append(trip_checks.where(F.col("tag").isNull() | ~F.col("tag").isin(list(excluded)) if excluded
                                        else F.lit(True)))
    by_table: dict[str, list[str]] = {}
    for t, c in LAYER_NOT_NULL + MART_NOT_NULL:
        if covered(t, "not_null") or (tag_of(t, c) is not None and tag_of(t, c) in excluded):
            continue
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        if t in without:
            continue
        frames.append(null_counts(t, tables[t], cols).select(
            "table_name", F.lit("not_null").alias("check_type"), "column_name",
            F.when(F.lit(t in TRIP_KEY_TABLES) & (F.col("column_name") == "trip_id"), F.lit(SAMPLE_ONLY))
            .alias("tag"), F.col("violating_rows").alias("violations")))
    for chk in declared_checks():
        if (chk.tag is not None and chk.tag in excluded) or any(n in without for n in chk.needs):
            continue
        if covered(chk.table_name, chk.check_type):
            continue
        if chk.check_type == "row_count_preserved" and conformed_rows is not None:
            counted = _count_rows(counts_differ(conformed_rows, tables["fct_trips"]))
        else:
            counted = chk.count(tables)
        frames.append(counted.select(
            F.lit(chk.table_name).alias("table_name"), F.lit(chk.check_type).alias("check_type"),
            F.lit(chk.column_name).alias("column_name"), F.lit(chk.tag).cast("string").alias("tag"),
            F.col("violations").cast("bigint").alias("violations")))
    unique = [(t, c) for t, c in LAYER_UNIQUE + MART_UNIQUE
              if t not in without and not (tag_of(t, c) is not None and tag_of(t, c) in excluded)]
    if from_cells and any(t in TRIP_KEY_TABLES for t, _ in unique):
        frames.append(repeated_trip_ids(tables["conformed_trips"]))
        unique = [(t, c) for t, c in unique if t not in TRIP_KEY_TABLES]
    if unique:
        frames.append(_unique_counts(tables, unique))
    report = _union(frames)
    return report.withColumn("status", F.when(F.col("violations") == 0, "pass").otherwise("fail"))


def repeated_trip_ids(conformed: DataFrame) -> DataFrame:
    """Repeated trip ids of every trip-grain table, from one shuffle of the ids.

    The staged feeds are the conformed trips of their service, and the fact has a row for each
    conformed trip, so counting every id by service answers for all four tables.
    """
    taxi = F.col("service_type") == config.TAXI_SERVICE_TYPE
    per_id = conformed.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count_if(taxi).alias("taxi"), F.count_if(~taxi).alias("app"))
    rows = {"stage_taxi_trips": F.col("taxi"), "stage_app_trips": F.col("app"),
            "conformed_trips": F.col("taxi") + F.col("app"), "fct_trips": F.col("taxi") + F.col("app")}
    counted = per_id.agg(*[F.count_if(n > 1).alias(t) for t, n in rows.items()])
    return counted.unpivot([], list(rows), "table_name", "violations").select(
        "table_name", F.lit("unique").alias("check_type"), F.lit("trip_id").alias("column_name"),
        F.lit(SAMPLE_ONLY).alias("tag"), "violations")


def _unique_counts(tables: Mapping[str, DataFrame], declared) -> DataFrame:
    """Duplicated values per declared unique column, zeros included, from one fused check."""
    spark = next(iter(tables.values())).sparkSession
    per_column = check_unique(tables, declared).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("violations"))
    listed = spark.createDataFrame([(t, c, tag_of(t, c)) for t, c in declared],
                                   "table_name string, column_name string, tag string")
    # One row per declared column at most.
    return (listed.join(F.broadcast(per_column), ["table_name", "column_name"], "left")
            .select("table_name", F.lit("unique").alias("check_type"), "column_name", "tag",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))
