"""Stored tables replace earlier relations of the same name without deleting anyone's data."""

from pyspark.sql import functions as F

from tripmarts.sources.store import TableStore, relation_kind


def test_store_replaces_views_and_tables(spark):
    store = TableStore(spark)
    spark.range(3).createOrReplaceTempView("replace_me")
    assert relation_kind(spark, "replace_me") == "view"
    stored = store.store("replace_me", spark.range(5))
    assert relation_kind(spark, "replace_me") == "table" and stored.count() == 5
    again = TableStore(spark).store("replace_me", spark.range(7))
    assert again.count() == 7
    assert spark.read.parquet(store.path("replace_me")).count() == 5


def test_managed_table_is_set_aside_not_dropped(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS keepers LOCATION '{tmp_path}/keepers.db'")
    spark.range(4).write.saveAsTable("keepers.precious")
    store = TableStore(spark)
    store.store("keepers.precious", spark.range(1).select(F.lit(1).alias("x")))
    assert spark.table("keepers.precious").count() == 1
    names = [t.name for t in spark.catalog.listTables("keepers")]
    aside = [n for n in names if n.startswith("precious_")]
    assert aside and spark.table(f"keepers.{aside[0]}").count() == 4
