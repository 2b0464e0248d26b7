"""Stored tables of a warehouse run: Parquet folders registered in the session catalog.

Each run writes into a folder of its own under a shared root (by default inside the cluster's
`spark.checkpoint.dir`), so writers never overwrite or delete what another run made. Replacing
a table means pointing its catalog name at the new folder; earlier folders stay until their
owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; every executor and later sessions can read it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or pass a storage root")
    return root.rstrip("/")


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def relation_kind(spark: SparkSession, name: str) -> str | None:
    """'table', 'view' or None for a name in the session catalog."""
    if not spark.catalog.tableExists(name):
        return None
    t = spark.catalog.getTable(name)
    return "view" if (t.isTemporary or (t.tableType or "").upper() == "VIEW") else "table"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def drop_relation(spark: SparkSession, name: str, aside_suffix: str | None = None) -> None:
    """Frees a catalog name whatever holds it, without deleting any data.

    Views and external tables only lose their catalog entry. A managed table owns its files, so it
    is renamed aside (to `<name>_<suffix>`) instead of dropped.
    """
    kind = relation_kind(spark, name)
    if kind is None:
        return
    t = spark.catalog.getTable(name)
    if t.isTemporary:
        spark.catalog.dropTempView(name)
    elif kind == "view":
        spark.sql(f"DROP VIEW IF EXISTS {_quoted(name)}")
    elif (t.tableType or "").upper() == "MANAGED":
        suffix = aside_suffix or new_run_id().replace("-", "_")
        spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(f'{name}_{suffix}')}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")


def write_together(frames: dict[str, DataFrame], max_parallel: int = 8) -> None:
    """Writes independent tables, given by folder, as concurrent Spark jobs.

    Small aggregates leave most of a cluster idle when written one after another; submitting
    them together lets the scheduler run their stages side by side.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        for future in [pool.submit(df.write.mode("errorifexists").parquet, path) for path, df in frames.items()]:
            future.result()


class TableStore:
    """Writes DataFrames as Parquet tables of one run and registers them by name."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/tripmarts").rstrip("/")
        self.run_id = run_id or new_run_id()
        self.run_dir = f"{self.root}/{self.run_id}"
        self._versions: dict[str, int] = {}

    def path(self, name: str) -> str:
        version = self._versions.get(name, 0)
        return f"{self.run_dir}/{name}" + (f"/v{version}" if version else "")

    def _next_path(self, name: str) -> str:
        self._versions[name] = self._versions.get(name, -1) + 1
        return self.path(name)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Writes `df` into a fresh folder of this run and returns that folder."""
        path = self._next_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def register(self, name: str, path: str, partitioned: bool = False, schema=None) -> DataFrame:
        """Points the catalog name at a written folder, replacing a table or view of that name.

        A known schema spares the catalog a footer read; partitioned tables infer theirs.
        """
        drop_relation(self.spark, name, self.run_id.replace("-", "_"))
        if schema is not None and not partitioned:
            self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet")
        if partitioned:
            self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def store(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Writes and registers a table; returns it read back from storage."""
        path = self.write(name, df, partition_by)
        return self.register(name, path, partitioned=bool(partition_by), schema=df.schema)

    def store_all(self, frames: dict[str, DataFrame], max_parallel: int = 8) -> dict[str, DataFrame]:
        """Writes independent tables as concurrent Spark jobs, then registers them in order."""
        paths = {name: self._next_path(name) for name in frames}
        write_together({paths[name]: df for name, df in frames.items()}, max_parallel)
        return {name: self.register(name, paths[name], schema=frames[name].schema) for name in frames}

    def publish(self, label: str, names: Iterable[str]) -> None:
        """Records under the root where tables of this run lie, so that later sessions find them."""
        at = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.spark.createDataFrame([(n, self.path(n)) for n in names], "name string, path string").coalesce(1).write.json(
            f"{self.root}/published/{label}/{at}-{self.run_id}")

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """Registers an unstored relation under a name, replacing a table or view of that name."""
        drop_relation(self.spark, name, self.run_id.replace("-", "_"))
        df.createOrReplaceTempView(name)
        return df


def published(spark: SparkSession, label: str, root: str | None = None) -> dict[str, DataFrame]:
    """The tables last published under a label, by whatever session; the root is that of `TableStore`."""
    folder = f"{(root or f'{shared_root(spark)}/tripmarts').rstrip('/')}/published/{label}"
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(written)
    if not found:
        raise FileNotFoundError(f"nothing is published in {folder}")
    last = max(status.getPath().getParent().toString() for status in found)
    return {r["name"]: spark.read.parquet(r["path"]) for r in spark.read.schema("name string, path string").json(last).collect()}
