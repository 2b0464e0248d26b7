"""The combined report has every declared check, and trip ids counted once give the same answers."""

from collections import Counter

import pytest

from tripmarts.operators import quality
from tripmarts.plans import jobs


def test_every_declared_check_is_reported(spark, odd_dir):
    rows = jobs.quality_report(spark, odd_dir).collect()
    named = Counter((r["table_name"], r["check_type"], r["column_name"]) for r in rows)
    declared = ([(t, "not_null", c) for t, c in quality.LAYER_NOT_NULL + quality.MART_NOT_NULL]
                + [(t, "unique", c) for t, c in quality.LAYER_UNIQUE + quality.MART_UNIQUE]
                + [(c.table_name, c.check_type, c.column_name) for c in quality.declared_checks()])
    assert named == Counter(declared) and len(rows) == 54
    # The ids counted once, against each table's own count.
    direct = quality.check_unique(jobs._lazy_tables(spark, odd_dir), [(t, "trip_id") for t in quality.TRIP_KEY_TABLES])
    repeats = {r["table_name"]: r["count"] for r in direct.groupBy("table_name").count().collect()}
    assert {r["table_name"]: r["violations"] for r in rows if (r["check_type"], r["column_name"]) == ("unique", "trip_id")} == {
        t: repeats.get(t, 0) for t in quality.TRIP_KEY_TABLES}


def test_a_missing_table_is_an_error(spark, odd_dir):
    tables = jobs._lazy_tables(spark, odd_dir)
    del tables["dim_date"]
    with pytest.raises(KeyError, match="dim_date"):
        quality.quality_report(tables)
