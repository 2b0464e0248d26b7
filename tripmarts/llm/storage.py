"""Intermediate tables of a corpus job, written to the cluster's shared folder.

A stored table cuts the lineage and survives a lost executor; each job writes into a folder of
its own, which stays until the owner of the shared folder clears it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmarts.sources.store import TableStore, new_run_id, shared_root
from tripmarts.sources.tables import read_table


class Scratch:
    """Stores DataFrames under one run folder and returns them as read back."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables = TableStore(spark, f"{shared_root(spark)}/corpus-jobs")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(self._tables.write(name, df))

    def keep_by(self, column: str, name: str, df: DataFrame) -> DataFrame:
        """Stores rows in buckets of a column, once for a name; joins on the column then need not shuffle them."""
        table = f"{name}_{new_run_id().replace('-', '_')}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(buckets, column).option("path", self.folder(name)).saveAsTable(table)
        kept = self.spark.table(table)
        # Only the catalog entry goes; the files stay where they are.
        self.spark.sql(f"DROP TABLE {table}")
        return kept

    def folder(self, name: str) -> str:
        """A path of this run for files that tasks write themselves."""
        return f"{self._tables.run_dir}/{name}"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")
