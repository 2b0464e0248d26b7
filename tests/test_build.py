"""A build derives every dimension and mart from one trip-cell aggregate; the results must equal
the marts computed directly from the fact, and the checks must agree with direct checks."""

import pytest

from tripmarts.operators import quality
from tripmarts.plans import build as build_plan
from tripmarts.plans import jobs
from tripmarts.plans.warehouse import STORED_TABLES
from tripmarts.sources.tables import RawSources

from oracle import assert_same_rows

ROUNDED = {c: 0.0100001 for c in ("activity_component", "growth_component", "fare_component",
                                  "airport_component", "opportunity_score")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, sf001, odd_dir):
    folder = sf001 if request.param == "sf0.01" else odd_dir
    result = build_plan.build_warehouse(spark, RawSources.read(spark, folder), exclude_tags=())
    return folder, result


@pytest.mark.parametrize("name", STORED_TABLES)
def test_stored_table_equals_direct_result(spark, built, name):
    folder, result = built
    direct = jobs.warehouse(spark, folder).relation(name)
    stored = result.warehouse[name]
    assert stored.columns == direct.columns
    assert_same_rows(stored.toPandas(), direct.toPandas(), loose=ROUNDED if name == "zone_opportunity" else None)


def test_build_counts_match_tables(built):
    _, result = built
    counts = {r["table_name"]: r["row_count"] for r in result.counts.collect()}
    assert set(counts) == set(STORED_TABLES)
    assert all(counts[n] == result.warehouse[n].count() for n in STORED_TABLES)


def test_cell_checks_agree_with_direct_checks(spark, built):
    folder, result = built
    from_build = {(r["table_name"], r["check_type"], r["column_name"]): r["violations"]
                  for r in result.report.collect()}
    direct_tables = jobs._lazy_tables(spark, folder)
    direct = {(r["table_name"], r["check_type"], r["column_name"]): r["violations"]
              for r in quality.quality_report(direct_tables).collect()}
    shared = set(from_build) & set(direct)
    assert len(shared) >= 40
    assert {k: from_build[k] for k in shared} == {k: direct[k] for k in shared}
    assert from_build[("dim_zone", "not_null", "borough")] >= 1
    assert not result.passed


def test_full_data_mode_skips_trip_key_checks(spark, sf001):
    result = build_plan.build_warehouse(spark, RawSources.read(spark, sf001), exclude_tags=("sample_only",))
    tags = {r["tag"] for r in result.report.collect()}
    assert "sample_only" not in tags
