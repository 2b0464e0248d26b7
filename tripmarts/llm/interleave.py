"""Shards that each match the mixture of sources of the whole corpus.

The rows of each source are shuffled by a seeded hash and ranked; a row's rank divided by the size
of its source is its place in the common order, in which every source is spread evenly. The order is
cut into contiguous shards whose row counts differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmarts.llm.storage import Scratch, documents
from tripmarts.llm.strata import slice_of, slices, stratum, without

SHARDS = 16


def _place(sizes: list[tuple[str, int]]) -> Column:
    """Place of a row in the common order, from its stratum's size `_n` and its rank `_rank` there.

    Row r of a source of n rows stands at (2r + 1) / 2n. From each source this counts the rows that
    stand earlier, and of those that stand at the same point the ones of a source with a smaller key.
    Whole numbers keep it exact; past 64 bits they are decimals.
    """
    wide = 4 * max((n for _, n in sizes), default=0) ** 2 >= 2 ** 63
    kind = "decimal(19,0)" if wide else "bigint"
    strata = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(n).alias("n")) for k, n in sizes]).cast(
        f"array<struct<key:string,n:{kind}>>")
    own, at = F.col("_n").cast(kind), (2 * F.col("_rank") + 1).cast(kind)

    def earlier(total: Column, other: Column) -> Column:
        first = (other["key"] <= F.col("_stratum")).cast("int").cast(kind)
        return total + F.call_function("div", at * other["n"] + own - 1 + first, 2 * own)

    # The row itself is among those counted for its own source.
    return F.aggregate(strata, F.lit(0).cast("bigint"), earlier) - 1


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, source: str = "source",
                       identity: tuple[str, ...] = ("doc_id", "text"), seed: int = 17) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard) to every row.

    `identity` names the columns that the shuffle hashes; rows equal in them are interchangeable.
    Rows without a source form a source of their own. An input column called shard or slot is
    replaced. An empty table gives an empty result. The work for a row grows with the number of
    sources, which may be hundreds.
    """
    keyed = docs.select(F.struct("*").alias("_row"), stratum(source).alias("_stratum"),
                        F.xxhash64(F.lit(seed), *identity).alias("_shuffled"), *[
                            F.col(c).alias(f"_by{i}") for i, c in enumerate(identity)])
    sizes = [(r["_stratum"], r["count"]) for r in keyed.groupBy("_stratum").count().orderBy("_stratum").collect()]
    total = sum(n for _, n in sizes)
    keyed = keyed.withColumn("_slice", slice_of("_shuffled", slices(total)))
    before = Window.partitionBy("_stratum").orderBy("_slice")
    starts = (keyed.groupBy("_stratum", "_slice").agg(F.count("*").alias("_rows"))
              .select("_stratum", "_slice", (F.sum("_rows").over(before) - F.col("_rows")).alias("_start"),
                      F.sum("_rows").over(Window.partitionBy("_stratum")).alias("_n")))
    within = Window.partitionBy("_stratum", "_slice").orderBy("_shuffled", *[f"_by{i}" for i in range(len(identity))])
    ranked = (keyed.withColumn("_nth", F.row_number().over(within)).join(starts, ["_stratum", "_slice"])
              .withColumn("_rank", F.col("_start") + F.col("_nth") - 1).withColumn("_place", _place(sizes)))
    shard = F.call_function("div", (F.col("_place") + 1) * shards - 1, F.lit(max(total, 1)))
    slot = F.col("_place") - F.call_function("div", F.col("shard") * F.lit(total), F.lit(shards))
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", slot.cast("bigint"))
            .select(*[F.col("_row")[c].alias(c) for c in without(docs, ("shard", "slot"))], "shard", "slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; no text is shuffled."""
    text = F.coalesce("text", F.lit(""))
    narrow = Scratch(spark).keep("sizes", documents(spark, source_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")))
    dealt = interleaved_shards(narrow, identity=("doc_id", "text_crc32", "size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")
