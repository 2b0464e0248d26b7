"""Every job with a DuckDB restatement returns the same rows and columns at sf0.01."""

import pytest

from tripmarts.plans import jobs
from tripmarts.plans.sql import available, reference_sql

from oracle import assert_same_rows, duck

# Columns rounded to two places may differ by one unit in the last place next to a midpoint.
ROUNDED = {c: 0.0100001 for c in ("activity_component", "growth_component", "fare_component",
                                  "airport_component", "opportunity_score", "avg_observed_fare")}
ROUNDED_QUERIES = {"zone_opportunity", "trip_summary"}


# Statements named for what a job returns where the job itself has another name.
ALIASES = {"raw_reload": "load_raw_feeds", "json_contract_export": "export_dashboard"}


def _compare(spark, folder, name):
    result = getattr(jobs, ALIASES.get(name, name))(spark, folder)
    expected = duck(folder, reference_sql(name))
    assert result.columns == list(expected.columns)
    assert_same_rows(result.toPandas(), expected, loose=ROUNDED if name in ROUNDED_QUERIES else None)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The small table set with NULLs, repeated rows and repeated keys."""
    _compare(spark, odd_dir, name)
