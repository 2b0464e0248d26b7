"""Monthly files as they are delivered: which delivery of a file counts, and what changes between months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions import columns as C
from tripmarts.sources.loads import SERVICE_FEEDS, file_month
from tripmarts.sources.tables import APP, TAXI

LINEAGE = ("source_file", "source_row_number")

CODES = ("VendorID", "RatecodeID", "payment_type", "PULocationID", "DOLocationID")
"""Numbers that stand for something; text columns are codes too."""


def deliveries(feeds: dict[str, DataFrame], landed: DataFrame) -> DataFrame:
    """One row for each delivery of a monthly file: landed_at, raw_rows, status and held_rows.

    `feeds` holds the raw rows by service type. Deliveries of a service with the same base name are one
    monthly file. Of those with rows the latest landed is 'current' (an unlisted one counts as earliest,
    then the greatest path wins), the others are 'superseded'; a listed file without rows is 'no_rows'.
    """
    counted = reduce(DataFrame.unionByName, [
        rows.groupBy(*LINEAGE).agg(F.count("*").alias("copies"))
        .groupBy(F.lit(service).alias("service_type"), F.col("source_file").alias("path"))
        .agg(F.sum("copies").alias("raw_rows"), F.count("*").alias("distinct_rows")) for service, rows in feeds.items()])
    listed = landed.groupBy("service_type", F.col("file_path").alias("path")).agg(F.max("landed_at").alias("landed_at"))
    # One row for each delivery from here on.
    found = listed.join(counted, ["service_type", "path"], "full").withColumn("raw_rows", F.coalesce("raw_rows", F.lit(0)))
    has_rows = F.col("raw_rows") > 0
    latest_first = Window.partitionBy("service_type", C.base_name("path")).orderBy(
        has_rows.desc(), F.col("landed_at").desc_nulls_last(), F.col("path").desc())
    status = F.when(~has_rows, "no_rows").when(F.row_number().over(latest_first) == 1, "current").otherwise("superseded")
    return found.withColumn("status", status).select(
        "service_type", "path", "landed_at", "raw_rows", "status",
        F.when(F.col("status") == "current", F.col("distinct_rows")).otherwise(0).alias("held_rows"))


def held_rows(rows: DataFrame, service: str, accounts: DataFrame) -> DataFrame:
    """One copy of each source row of the current deliveries, with all columns."""
    current = accounts.where((F.col("service_type") == service) & (F.col("status") == "current")).select(F.col("path").alias("source_file"))
    return rows.join(current, "source_file", "left_semi").select(*rows.columns).dropDuplicates(list(LINEAGE))


def source_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """For each feed, file month and source column: rows, filled rows and codes that no earlier month has.

    new_codes is NULL in the first month of a feed and for columns that hold no codes. A scan counts how
    often each column is filled; another collapses the codes to their first month in the tasks that read them.
    """
    return reduce(DataFrame.unionByName, [_drift(service, rows) for service, rows in feeds.items()])


def _code_text(rows: DataFrame, column: str) -> F.Column:
    """A code as text; numbers as plain decimals without trailing zeros."""
    if dict(rows.dtypes)[column] == "string":
        return F.col(column)
    return F.regexp_replace(F.col(column).cast("decimal(38,10)").cast("string"), r"\.?0+$", "") if dict(rows.dtypes)[column] in (
        "double", "float") else F.col(column).cast("string")


def _drift(service: str, rows: DataFrame) -> DataFrame:
    columns = [c for c in rows.columns if c not in LINEAGE]
    codes = [c for c in columns if c in CODES or dict(rows.dtypes)[c] == "string"]
    months = rows.withColumn("file_month", file_month())
    filled = months.groupBy("file_month").agg(F.count("*").alias("raw_rows"), *[F.count(F.col(c)).alias(c) for c in columns])
    filled = filled.select("file_month", "raw_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled_rows")) for c in columns])).alias("c")).select("file_month", "raw_rows", "c.*")
    first = (months.select("file_month", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _code_text(rows, c).alias("code")) for c in codes])).alias("c"))
        .where("c.code is not null").groupBy("c.column_name", "c.code").agg(F.min("file_month").alias("file_month"))
        .groupBy("column_name", "file_month").agg(F.sort_array(F.collect_list("code")).alias("codes")))
    earliest = F.min("file_month").over(Window.partitionBy())
    has_codes = F.col("column_name").isin(codes) & (F.col("file_month") > earliest)
    return filled.join(first, ["column_name", "file_month"], "left").select(
        F.lit(service).alias("feed"), "file_month", "column_name", "raw_rows", "filled_rows",
        F.when(has_codes, F.coalesce("codes", F.array().cast("array<string>"))).alias("new_codes"))


def by_service(taxi: DataFrame, app: DataFrame) -> dict[str, DataFrame]:
    return {service: {TAXI: taxi, APP: app}[name] for service, name in SERVICE_FEEDS.items()}
