"""Versioned JSON dataset envelopes: `{schema_version, row_count, data: [...]}`.

Each envelope is one JSON document with sorted keys, explicit NULLs and ISO dates, built and
written by Spark (`to_json` over a sorted `collect_list`). Envelopes hold published marts, whose
size is bounded by zones, months and operators rather than by trips.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, NumericType, StructType

from tripmarts import config

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "dateFormat": "yyyy-MM-dd"}


class ContractError(ValueError):
    """An envelope breaks the contract: mixed versions or a row count that does not match."""


@dataclass(frozen=True)
class SortKey:
    """One term of a publication order; NULLs always sort last."""

    column: str
    descending: bool = False


def _export_column(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, DecimalType):
        return F.col(name).cast("double").alias(name)
    return F.col(name)


def _order_terms(df: DataFrame, order: Sequence[SortKey]) -> list[Column]:
    terms = []
    for i, key in enumerate(order):
        c = F.col(key.column)
        terms.append(c.isNull().alias(f"_k{i}n"))
        if key.descending:
            if not isinstance(df.schema[key.column].dataType, NumericType):
                raise ValueError("descending publication order is supported on numbers only")
            terms.append((-c).alias(f"_k{i}"))
        else:
            terms.append(c.alias(f"_k{i}"))
    return terms


def envelope(df: DataFrame, order: Sequence[SortKey], version: str = config.CONTRACT_VERSION) -> DataFrame:
    """One row: the envelope document as JSON text in column `json`, and its row count."""
    names = sorted(df.columns)
    keyed = df.select(*_order_terms(df, order), F.struct(*[_export_column(df, n) for n in names]).alias("r"))
    key_names = [c for c in keyed.columns if c != "r"]
    packed = keyed.agg(F.count(F.lit(1)).alias("row_count"),
                       F.sort_array(F.collect_list(F.struct(*key_names, "r"))).alias("_sorted"))
    doc = packed.select(
        F.struct(F.transform("_sorted", lambda e: e["r"]).alias("data"),
                 F.col("row_count").cast("bigint").alias("row_count"),
                 F.lit(version).alias("schema_version")).alias("doc"),
        "row_count")
    return doc.select(F.to_json("doc", JSON_OPTIONS).alias("json"), "row_count")


def write_envelope(doc: DataFrame, path: str) -> None:
    """Writes the one-document envelope as a single text file in a fresh folder `path`."""
    doc.select("json").coalesce(1).write.mode("errorifexists").text(path)


def read_envelopes(spark: SparkSession, folder: str, datasets: Sequence[str]) -> DataFrame:
    """Reads envelopes back; errors name the dataset whose version or row count disagrees.

    Output: dataset, schema_version, row_count (declared), data_rows (counted).
    """
    frames = []
    for name in datasets:
        raw = spark.read.option("multiLine", "true").json(f"{folder}/{name}.json")
        frames.append(raw.select(F.lit(name).alias("dataset"), F.col("schema_version").cast("string"),
                                 F.col("row_count").cast("bigint"),
                                 F.size("data").cast("bigint").alias("data_rows")))
    summary = reduce(lambda a, b: a.unionByName(b), frames)
    checked = summary.collect()
    versions = {r["schema_version"] for r in checked}
    if len(versions) > 1:
        first = checked[0]["schema_version"]
        odd = [r["dataset"] for r in checked if r["schema_version"] != first]
        raise ContractError(f"schema_version differs between datasets: {odd} vs {first}")
    for r in checked:
        if r["row_count"] != r["data_rows"]:
            raise ContractError(f"dataset {r['dataset']}: row_count {r['row_count']} but {r['data_rows']} rows")
    return spark.createDataFrame(checked, summary.schema)


def read_rows(spark: SparkSession, folder: str, dataset: str, schema: StructType) -> DataFrame:
    """The data rows of one envelope, typed by `schema` (dates and times parsed back)."""
    text = spark.read.text(f"{folder}/{dataset}.json", wholetext=True)
    env_schema = StructType().add("data", ArrayType(schema))
    parsed = text.select(F.from_json("value", env_schema, JSON_OPTIONS).alias("e"))
    return parsed.select(F.inline("e.data")).select(*[f.name for f in schema.fields])


def manifest(spark: SparkSession, counts: Mapping[str, int], version: str = config.CONTRACT_VERSION) -> DataFrame:
    return spark.createDataFrame([(k, version, int(v)) for k, v in counts.items()],
                                 "dataset string, schema_version string, row_count bigint")
