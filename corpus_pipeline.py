"""From raw documents to training shards, in five stages.

Each stage is a function of (spark, docs, source_dir) that returns a DataFrame. `run` applies them
in order to the documents of a folder and stores what each returns, so a stage reads its input from
storage and a lost executor costs no more than the stage at work. All stages but the last keep the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm import decontaminate, interleave, language_id, near_duplicates, temperature_mix
from tripmarts.llm.storage import Scratch, documents
from tripmarts.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that resemble none of the languages of the corpus."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    judged = language_id.identified(packed, language_id.fit(spark, docs))
    return judged.where("not rejected").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.deduplicated(spark, docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that hold copies of benchmark items."""
    return decontaminate.decontaminated(spark, docs, read_table(spark, source_dir, "benchmark"))


def balanced_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Plays small sources up to twice, so that large ones weigh less; every document stays."""
    return temperature_mix.mixed(spark, docs).select(*[F.col(f"`{c}`") for c in docs.columns])


def shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deals the documents to shards that each match the mixture; adds shard and slot."""
    return interleave.interleaved_shards(docs)


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("decontamination", without_benchmarks),
          ("mixture", balanced_sources), ("shards", shards)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of the folder through every stage."""
    scratch, docs = Scratch(spark), documents(spark, source_dir)
    for name, stage in STAGES:
        docs = scratch.keep(name.replace(" ", "_"), stage(spark, docs, source_dir))
    return docs
