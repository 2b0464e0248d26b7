"""File scans with row lineage: headed CSV, drifting Parquet sets, Parquet row positions.

Every scan tags each row with the file it came from and its 0-based position in that file,
before any filter. Parquet positions come from the reader itself (`_metadata.row_index`). CSV has
no such field, so positions are rebuilt from the split layout: rows of one split keep file order
and consecutive ids, and each split is offset by the rows of the earlier splits of its file.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructField, StructType, \
    TimestampNTZType, TimestampType

CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
               "nullValue": "", "mode": "FAILFAST", "enforceSchema": "false"}


def matched_paths(spark: SparkSession, path: str) -> list[str]:
    """Files matching a path or glob, those in nested folders included; none is an error.

    Names that start with an underscore or a dot are hidden, as for Spark's own readers.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    statuses = fs.globStatus(hpath)
    found = []
    for st in statuses or []:
        if st.isDirectory():
            top, files = st.getPath().toString().rstrip("/"), fs.listFiles(st.getPath(), True)
            while files.hasNext():
                file = files.next().getPath().toString()
                if not any(name.startswith(("_", ".")) for name in file[len(top) + 1:].split("/")):
                    found.append(file)
        else:
            found.append(st.getPath().toString())
    if not found:
        raise FileNotFoundError(f"no file matches {path}")
    return sorted(found)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, types: dict[str, str] | None = None) -> DataFrame:
    """Headed CSV files with their file path and 0-based data-row position in each file.

    Types are inferred unless `schema` is given, apart from the columns that `types` names with one: text
    does not tell an int from a bigint. Times without a zone stay without one, whatever the session's zone
    is. A file whose header names other columns is an error. Positions are exact without a global sort:
    rows are numbered inside each file split, and each split is shifted by the row count of the
    earlier splits of the same file (one small aggregate per split).
    """
    files = matched_paths(spark, path)
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        inferred = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(files).schema
        schema = StructType([StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType)
                             for f in inferred])
    if types:
        unknown = set(types) - set(schema.fieldNames())
        if unknown:
            raise ValueError(f"no such columns: {sorted(unknown)}")
        schema = StructType([StructField(f.name, DataType.fromDDL(types[f.name]) if f.name in types else f.dataType) for f in schema])
    raw = reader.schema(schema).csv(files)
    data_cols = [c for c in raw.columns]
    tagged = raw.select("*", F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_id"))
    splits = tagged.groupBy("source_file", "_block").agg(F.min("_id").alias("_first"),
                                                         F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    # One row per file split; the split count follows the byte size of the input, and the join
    # is left to the planner (broadcast when small, shuffled otherwise).
    return (tagged.join(splits.select("source_file", "_block", "_first", "_offset"), ["source_file", "_block"])
            .select(*data_cols, "source_file",
                    (F.col("_offset") + F.col("_id") - F.col("_first")).cast("bigint").alias("source_row_number")))


def parquet_row_lineage(spark: SparkSession, path: str) -> DataFrame:
    """Parquet rows with their file path and 0-based position in that file, before any filter.

    Columns are aligned by name, so one that only some files have is kept.
    """
    return parquet_scan_by_name(spark, path, lineage=True).rows


_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def widest(a: DataType, b: DataType) -> DataType:
    """The type both values fit: integers widen to the larger integer, integers and floats to double."""
    if a == b:
        return a
    ra, rb = _INTEGRAL_RANK.get(type(a)), _INTEGRAL_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    numeric = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return DoubleType()
    raise TypeError(f"cannot align {a.simpleString()} with {b.simpleString()}")


@dataclass
class ScanResult:
    rows: DataFrame
    file_count: int


_SPARK_ROW_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def arrow_path(uri: str):
    """A pyarrow file system and path for a file URI from the cluster's file listing."""
    from urllib.parse import urlparse

    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), urlparse(uri).path
    for hadoop_scheme in ("s3a://", "s3n://"):
        if uri.startswith(hadoop_scheme):
            uri = "s3://" + uri[len(hadoop_scheme):]
    return fs.FileSystem.from_uri(uri)


def _footer_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each file's Parquet schema, plus the Spark schema stored with it, as one text key."""
    import pyarrow.parquet as pq

    for batch in batches:
        keys = []
        for uri in batch["path"]:
            filesystem, local = arrow_path(uri)
            meta = pq.read_metadata(local, filesystem=filesystem)
            stored = (meta.metadata or {}).get(_SPARK_ROW_SCHEMA_KEY, b"")
            # The schema text opens with a line naming the Python object; the tree follows it.
            tree = str(meta.schema).split("\n", 1)[1]
            keys.append(tree + stored.decode("utf-8", "replace"))
        yield pd.DataFrame({"path": batch["path"], "schema_key": keys})


def parquet_scan_by_name(spark: SparkSession, path: str, lineage: bool = False) -> ScanResult:
    """Every Parquet file of a path or glob, columns aligned by name across drifting schemas.

    Files are grouped by their footer schema and each group is read by one scan; the groups are
    cast to the widest type per column and united by name, whatever its case, with absent columns NULL.
    Names and their order follow the schema shared by the most files, then columns first seen elsewhere. `lineage` adds
    source_file and source_row_number, replacing columns of those names.

    The footers are read by Spark tasks, a slice of the file list each, so the listing scales
    with the cluster; the driver resolves the Spark schema of one file per distinct footer schema.
    """
    files = matched_paths(spark, path)
    slices = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    keyed = (spark.createDataFrame([(f,) for f in files], "path string").repartition(slices)
             .mapInPandas(_footer_keys, "path string, schema_key string")
             .groupBy("schema_key").agg(F.min("path").alias("first_path"), F.collect_list("path").alias("paths"))
             .collect())
    # Groups in the order of their first file, members in path order; footers that differ only
    # in what Spark ignores resolve to one Spark schema and share a group.
    by_schema: OrderedDict[str, tuple[StructType, list[str]]] = OrderedDict()
    for g in sorted(keyed, key=lambda g: g["first_path"]):
        schema = spark.read.parquet(g["first_path"]).schema
        by_schema.setdefault(schema.json(), (schema, []))[1].extend(g["paths"])
    groups = [(schema, sorted(members)) for schema, members in by_schema.values()]
    target: OrderedDict[str, StructField] = OrderedDict()
    for schema, _ in sorted(groups, key=lambda g: -len(g[1])):
        for fld in schema.fields:
            known = target.get(fld.name.lower())
            target[fld.name.lower()] = StructField(known.name, widest(known.dataType, fld.dataType)) if known else fld
    origin = {"source_file": F.col("_metadata.file_path"), "source_row_number": F.col("_metadata.row_index").cast("bigint")}
    origin = origin if lineage else {}
    frames = []
    for schema, members in groups:
        df = spark.read.schema(schema).parquet(*members)
        present = {n.lower(): n for n in schema.fieldNames()}
        frames.append(df.select(*[
            (F.col(present[n]) if n in present else F.lit(None)).cast(f.dataType).alias(f.name) for n, f in target.items() if n not in origin],
            *[c.alias(n) for n, c in origin.items()]))
    rows = reduce(lambda a, b: a.unionByName(b), frames)
    return ScanResult(rows, len(files))
