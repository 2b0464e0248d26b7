"""A raw trip load that can stop at any point and resume without loss or repeats.

The load works in batches of whole source files. Each batch writes the rows of its files, one
row per (source_file, source_row_number), into a folder of its own; Spark's commit marker
(`_SUCCESS`) makes the batch count. A restart compares the rows of every source file with those
the committed batches hold and loads only what is missing, also from a file that has grown; a batch
stopped mid-write has no marker and is ignored, so nothing is ever deleted to recover. The raw
relation changes only when a run has loaded everything: it is the union of the batches listed then.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_KEY = ("source_file", "source_row_number")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@dataclass
class ResumableRawLoad:
    """Batched, restartable load of one feed into `<root>/<feed>/batch=<id>` folders."""

    spark: SparkSession
    root: str
    feed: str
    files_per_batch: int = 12

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.feed}"

    def committed_batches(self) -> list[str]:
        jvm, fs = _fs(self.spark, self.folder)
        Path = jvm.org.apache.hadoop.fs.Path
        if not fs.exists(Path(self.folder)):
            return []
        out = []
        for st in fs.listStatus(Path(self.folder)):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch=") and fs.exists(Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
        return sorted(out)

    def _committed(self) -> DataFrame | None:
        batches = self.committed_batches()
        return self.spark.read.parquet(*batches) if batches else None

    def _published(self) -> list[str]:
        """Finished lists of batches, oldest first."""
        jvm, fs = _fs(self.spark, self.folder)
        marks = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.folder}/published=*/_SUCCESS")) or []
        return sorted(m.getPath().getParent().toString() for m in marks)

    def held(self) -> DataFrame | None:
        """The raw relation as of the last run that loaded everything; None before the first."""
        lists = self._published()
        if not lists:
            return None
        return self.spark.read.parquet(*sorted(r["value"] for r in self.spark.read.text(lists[-1]).collect()))

    def _publish(self) -> None:
        batches = self.committed_batches()
        number = int(self._published()[-1].rsplit("=", 1)[-1]) + 1 if self._published() else 0
        if batches:
            self.spark.createDataFrame([(b,) for b in batches], "value string").coalesce(1).write.mode("overwrite").text(
                f"{self.folder}/published={number:08d}")

    def run(self, landed: DataFrame, stop_after_batches: int | None = None) -> int:
        """Loads every source row not yet held; returns the number of batches written.

        `stop_after_batches` ends the run early, as a stop between batches would.
        """
        def rows_of(df: DataFrame) -> dict[str, int]:
            # One row per source file: a short list, bounded by months times re-deliveries.
            return {r[0]: r[1] for r in df.groupBy("source_file").agg(F.count_distinct("source_row_number")).collect()}

        committed = self._committed()
        held = rows_of(committed) if committed is not None else {}
        todo = sorted(f for f, n in rows_of(landed).items() if n > held.get(f, 0))
        written = 0
        for i in range(0, len(todo), self.files_per_batch):
            if stop_after_batches is not None and written >= stop_after_batches:
                return written
            chunk = todo[i:i + self.files_per_batch]
            rows = landed.where(F.col("source_file").isin(chunk)).dropDuplicates(list(SOURCE_KEY))
            grown = [f for f in chunk if f in held]
            if grown:
                known = committed.where(F.col("source_file").isin(grown)).select(*SOURCE_KEY)
                rows = rows.join(known, list(SOURCE_KEY), "left_anti").select(*landed.columns)
            rows.write.mode("errorifexists").parquet(f"{self.folder}/batch={uuid.uuid4().hex}")
            written += 1
        if written or not self._published():
            self._publish()
        return written


def restart_summary(landed: dict[str, DataFrame], loads: dict[str, ResumableRawLoad]) -> DataFrame:
    """Per feed: landed rows, held rows and the repeats the load removed."""
    frames = []
    for feed, df in landed.items():
        held = loads[feed].held()
        landed_count = df.agg(F.count(F.lit(1)).alias("landed_rows"))
        held_count = (held.agg(F.count(F.lit(1)).alias("held_rows")) if held is not None
                      else df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("held_rows")))
        both = (landed_count.select("landed_rows", F.lit(None).cast("bigint").alias("held_rows"))
                .unionByName(held_count.select(F.lit(None).cast("bigint").alias("landed_rows"), "held_rows"))
                .agg(F.max("landed_rows").alias("landed_rows"), F.max("held_rows").alias("held_rows")))
        frames.append(both.select(F.lit(feed).alias("feed"), "landed_rows", "held_rows",
                                  (F.col("landed_rows") - F.col("held_rows")).alias("repeats_removed")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
