"""File scans: exact per-file row positions across splits, drift alignment, missing paths."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType)

from tripmarts.sources import scans


def _one_csv(spark, folder, rows):
    staged = f"{folder}_writing"
    spark.range(rows).select(F.col("id").alias("n"), F.concat(F.lit("row-"), F.col("id")).alias("label")) \
        .coalesce(1).write.option("header", "true").csv(staged)
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = [st.getPath() for st in fs.listStatus(Path(staged)) if st.getPath().getName().startswith("part-")][0]
    fs.mkdirs(Path(folder))
    fs.rename(part, Path(f"{folder}/data.csv"))


def test_csv_positions_are_exact_across_many_splits(spark, tmp_path):
    folder = str(tmp_path / "csv")
    _one_csv(spark, folder, 5000)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        scanned = scans.csv_scan(spark, f"{folder}/*.csv", spark.range(1).select(
            F.col("id").alias("n"), F.lit("x").alias("label")).schema)
        assert scanned.rdd.getNumPartitions() > 10
        rows = scanned.select("n", "source_row_number").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 5000
    assert all(r["n"] == r["source_row_number"] for r in rows)


def test_parquet_positions_survive_a_later_filter(spark, tmp_path):
    folder = str(tmp_path / "pq")
    spark.range(1000).coalesce(1).write.parquet(folder)
    tagged = scans.parquet_row_lineage(spark, f"{folder}/*.parquet")
    kept = tagged.where(F.col("id") % 7 == 3).collect()
    assert all(r["id"] == r["source_row_number"] for r in kept)


def test_drift_is_aligned_by_name_and_widened(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    spark.range(3).select(F.col("id").cast("int").alias("zone"), F.lit(1.5).alias("fee")).write.parquet(a)
    spark.range(2).select(F.lit("x").alias("extra"), F.col("id").alias("zone")).write.parquet(b)
    result = scans.parquet_scan_by_name(spark, f"{tmp_path}/*/*.parquet")
    assert result.file_count >= 2
    assert dict(result.rows.dtypes) == {"zone": "bigint", "fee": "double", "extra": "string"}
    assert result.rows.count() == 5 and result.rows.where(F.col("fee").isNull()).count() == 2


def test_files_sharing_a_footer_schema_are_read_by_one_scan(spark, tmp_path):
    for name, count in (("a", 4), ("b", 3)):
        spark.range(count).select(F.col("id").cast("int").alias("zone")).repartition(2).write.parquet(str(tmp_path / name))
    spark.range(5).select(F.col("id").alias("zone"), F.lit("y").alias("tag")).write.parquet(str(tmp_path / "c"))
    result = scans.parquet_scan_by_name(spark, f"{tmp_path}/*/*.parquet")
    scans_in_plan = [n for n in result.rows._jdf.queryExecution().optimizedPlan().collectLeaves()
                     .mkString("\n").split("\n") if "Relation" in n]
    assert len(scans_in_plan) == 2
    assert result.rows.columns == ["zone", "tag"]
    assert sorted(r["zone"] for r in result.rows.collect()) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4]


def test_a_path_matching_nothing_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scans.csv_scan(spark, f"{tmp_path}/nothing/*.csv")
    with pytest.raises(FileNotFoundError):
        scans.parquet_scan_by_name(spark, f"{tmp_path}/nothing/*.parquet")


NUMERIC = [ByteType(), ShortType(), IntegerType(), LongType(), FloatType(), DoubleType()]


@given(st.sampled_from(NUMERIC), st.sampled_from(NUMERIC))
def test_widest_type_is_symmetric_and_holds_both(a, b):
    wide = scans.widest(a, b)
    assert wide == scans.widest(b, a)
    if a == b:
        assert wide == a
    elif isinstance(a, (FloatType, DoubleType)) or isinstance(b, (FloatType, DoubleType)):
        assert wide == DoubleType()
    else:
        assert wide in (a, b) and NUMERIC.index(wide) == max(NUMERIC.index(a), NUMERIC.index(b))


def test_text_and_numbers_do_not_align():
    with pytest.raises(TypeError):
        scans.widest(StringType(), LongType())
