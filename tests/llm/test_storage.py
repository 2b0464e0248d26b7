"""Intermediate tables of corpus jobs."""

from tripmarts.llm.storage import Scratch


def test_rows_kept_by_a_column_are_whole_and_leave_no_table(spark):
    before = spark.catalog.listTables()
    rows = spark.range(500).selectExpr("if(id % 50 = 0, null, cast(cast(id % 90 as string) as binary)) as node", "id")
    kept = Scratch(spark).keep_by("node", "rows", rows)
    assert kept.exceptAll(rows).count() == rows.exceptAll(kept).count() == 0 and kept.count() == 500
    assert spark.catalog.listTables() == before
    joined = kept.hint("merge").join(rows.select("node").distinct(), "node")
    assert joined.count() == 490 and "Bucketed: true" in joined._jdf.queryExecution().executedPlan().toString()
