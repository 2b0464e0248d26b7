"""Incremental merge: the final fact equals the fact of all rows, one row per trip id."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmarts.plans import incremental, jobs
from tripmarts.sources.loads import file_month
from tripmarts.sources.store import TableStore
from tripmarts.sources.tables import APP, TAXI, read_table

import builders
from oracle import assert_same_rows


def test_merge_equals_full_build_and_reruns_change_nothing(spark, sf0001):
    taxi, app = read_table(spark, sf0001, TAXI), read_table(spark, sf0001, APP)
    inc = incremental.run_incremental(spark, taxi, app, cutoff=dt.date(2025, 7, 1), store=TableStore(spark))
    merged = inc.fact()
    full = jobs.warehouse(spark, sf0001).fact.dropDuplicates(["trip_id"])
    assert merged.count() == full.count() == full.select("trip_id").distinct().count()
    assert_same_rows(merged.toPandas(), full.toPandas())
    touched = {m for s in inc.steps for m in s.touched_months}
    assert dt.date(2025, 7, 1) in touched
    before = merged.toPandas()
    month = dt.date(2025, 12, 1)
    later_files = [r[0] for r in taxi.where(file_month() == F.lit(month)).select("source_file").distinct().collect()]
    later_files += [r[0] for r in app.where(file_month() == F.lit(month)).select("source_file").distinct().collect()]
    step = inc.merge(taxi.where(file_month() == F.lit(month)), app.where(file_month() == F.lit(month)), month,
                     sorted(later_files))
    assert step.touched_months == []
    assert_same_rows(inc.fact().toPandas(), before)


def test_backfill_equals_fares_of_the_merged_fact(spark, sf0001):
    from tripmarts.operators import marts
    taxi, app = read_table(spark, sf0001, TAXI), read_table(spark, sf0001, APP)
    inc = incremental.run_incremental(spark, taxi, app, cutoff=dt.date(2025, 7, 1), store=TableStore(spark))
    touched = inc.backfill_fares()
    assert touched
    expected = marts.fare_positioning(inc.fact())
    assert_same_rows(inc.fares().toPandas(), expected.toPandas())


def test_another_session_completes_a_stopped_merge_and_goes_on(spark, monkeypatch):
    """May's merge stops before it reaches the fact; a new session finishes it and merges June."""
    months = {m: f"yellow_tripdata_2024-{m:02}.parquet" for m in (4, 5, 6)}
    raw = builders.frames(spark, [builders.taxi_row(n, dt.datetime(2024, m, 9, n), source_file=f)
                                  for m, f in months.items() for n in (1, 2)])

    def landed(month):
        return raw.taxi.where(F.col("source_file") == months[month]), raw.app.limit(0), dt.date(2024, month, 1), [months[month]]

    store = TableStore(spark)
    first = incremental.IncrementalFact(spark, store)
    first.start(*landed(4)[:2])
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental.IncrementalFact, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            first.merge(*landed(5))
    assert first.fact().count() == 2
    second = incremental.IncrementalFact.resume(spark, TableStore(spark, store.root, store.run_id))
    assert second.fact().count() == 4
    assert second.merge(*landed(5)).files == []
    assert second.merge(*landed(6)).touched_months == [dt.date(2024, 6, 1)]
    assert second.fact().count() == second.fact().select("trip_id").distinct().count() == 6
    assert [tuple(r) for r in second.log().orderBy("file_month").select("source_file", "merged_rows").collect()] == [
        (months[5], 2), (months[6], 2)]
