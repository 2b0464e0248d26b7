"""Physical plans have the shape the design relies on at scale."""

import re

from tripmarts.operators import quality
from tripmarts.plans import jobs
from tripmarts.plans.warehouse import stored_marts


def plan_text(df) -> str:
    """The formatted physical plan, with full scan details."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def test_window_and_rules_reach_the_scan(spark, sf001):
    text = plan_text(jobs.warehouse(spark, sf001).staged_taxi)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2026-01-01T00:00)" in text
    assert "LessThanOrEqual(PULocationID,265)" in text


def test_marts_never_compute_trip_ids(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    for name in ("market_overview", "fare_positioning", "hourly_demand", "market_concentration", "zone_opportunity"):
        text = plan_text(wh.relation(name))
        assert "md5(concat_ws(|, yellow" not in text and "md5(concat_ws(|, fhvhv" not in text, name
        assert "source_row_number" not in text, name


def test_flagship_reads_each_feed_once(spark, sf001):
    text = plan_text(jobs.warehouse(spark, sf001).zone_opportunity)
    assert scans(text) == 3  # taxi feed, app feed, zone lookup


def test_marts_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.warehouse(spark, sf001).fare_positioning)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("store_and_fwd_flag" not in s and "RatecodeID" not in s for s in schemas)


def test_dimension_joins_are_broadcast(spark, sf001):
    text = plan_text(jobs.warehouse(spark, sf001).market_overview)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_hourly_demand_has_no_distinct_expansion(spark, sf001):
    text = plan_text(jobs.warehouse(spark, sf001).hourly_demand)
    assert "Expand" not in text


def test_trip_cells_read_each_feed_once(spark, sf001):
    from tripmarts.operators import cells
    text = plan_text(cells.trip_cells(jobs.warehouse(spark, sf001).conformed))
    assert scans(text) == 2
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
    assert "md5(concat_ws(|, yellow" not in text


def test_marts_from_cells_broadcast_the_zone_dimension(spark, sf001):
    from tripmarts.operators import cells
    wh = jobs.warehouse(spark, sf001)
    text = plan_text(cells.market_overview(cells.trip_cells(wh.conformed), wh.dim_zone))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_views_and_exports_of_a_build_read_no_trips(spark, sf001):
    jobs.build_warehouse(spark, sf001)
    marts = stored_marts(spark)
    for view in (jobs.market_slice, jobs.market_rollup, jobs.slice_kpis, jobs.filter_domains, jobs.operator_month_series,
                 jobs.zone_ranking, jobs.top_zones, jobs.zone_score_breakdown, jobs.hourly_in_scope, jobs.weekday_hour_grid,
                 jobs.demand_heatmap, jobs.filtered_dashboard_view, jobs.ordered_extracts):
        text = plan_text(view(spark, sf001, marts=marts))
        assert "yellow_trips" not in text and "fhvhv_trips" not in text, view.__name__
    # The gate counts the raw rows of the load record, and nothing else of the trips.
    schemas = re.findall(r"_trips\.parquet\][\s\S]*?ReadSchema: struct<([^>]*)>", plan_text(jobs.check_publishable(spark, sf001, marts=marts)))
    assert schemas == ["", ""]


def test_views_and_reports_read_each_feed_once_at_most(spark, sf001):
    for job in (jobs.slice_kpis, jobs.filter_domains, jobs.operator_month_series, jobs.weekday_hour_grid, jobs.demand_heatmap,
                jobs.grain_keys, jobs.annual_growth, jobs.check_ratio_reconciles, jobs.source_row_counts, jobs.zone_hour_baseline_forecast):
        text = plan_text(job(spark, sf001))
        assert len(re.findall(r"Location: .*yellow_trips", text)) <= 1, job.__name__


def test_one_shuffle_of_trip_ids_answers_every_uniqueness_check(spark, sf001):
    text = plan_text(quality.repeated_trip_ids(jobs.warehouse(spark, sf001).conformed))
    assert len(re.findall(r"Arguments: hashpartitioning\(trip_id", text)) == 1
