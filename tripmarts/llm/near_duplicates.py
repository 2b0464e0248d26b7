"""Near-duplicate documents: groups connected by word shingles in common.

Every document gets a one-permutation MinHash signature: one hash per shingle, the least in each of
BINS bins, and empty bins filled from full ones by the same random probes for all documents (optimal
densification). Bands of the signature put similar documents into common buckets. In each bucket all
documents are compared with HUBS of them only, those that share most buckets with others, so pairs
grow with the members of a bucket and not with their square. Full shingle sets confirm every link.
What the hubs leave unlinked gets hubs of its own in the next turn, until a turn finds no link.
Then all documents that still share a bucket with another group are joined on their rarest shingles,
which finds every link among them that no hub has shown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.components import connected_components
from tripmarts.llm.storage import Scratch, documents
from tripmarts.llm.text import U64, mix, shingle_set

WORDS = 5
SIMILARITY = 75
"""Least intersection over union of two shingle sets, in percent."""

BINS = 128
ROWS = 4
"""Bins in a band. A link at the least similarity misses all 32 bands with a chance of 5 in a million."""

HUBS = 4

CELLS = 1 << 21
"""Counters of shingles, by hash. They only order shingles by how common they are, so shared counters lose no link."""

_PROBES = (mix(np.arange(512 * BINS, dtype=U64) + U64(0x5EED)) % U64(BINS)).astype(np.int64).reshape(512, BINS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least shingle hash of each bin; an empty bin copies the first full one that its probes hit."""
    hashes = mix(shingles)
    least = np.full(BINS, ~U64(0))
    np.minimum.at(least, (hashes % U64(BINS)).astype(np.int64), hashes)
    full = least != ~U64(0)
    if not full.all():
        for probes in (_PROBES[:24], _PROBES):
            hit = full[probes]
            if hit.any(0).all():
                break
        source = probes[hit.argmax(0), np.arange(BINS)]
        source = np.where(hit.any(0), source, np.flatnonzero(full)[0])
        least = np.where(full, least, least[source])
    return least


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of ROWS bins."""
    rows = signature(shingles).reshape(-1, ROWS)
    out = np.arange(len(rows), dtype=U64)
    for i in range(ROWS):
        out = mix(out + rows[:, i])
    return out


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 1000):
            part = batch.iloc[i:i + 1000]
            sets = [shingle_set(t, WORDS) for t in part["text"]]
            yield pd.DataFrame({
                "doc_id": part["doc_id"].array, "row_key": part["row_key"].array,
                "n_shingles": np.array(list(map(len, sets)), dtype=np.int64),
                "node": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [bands(s).view(np.int64) if len(s) else None for s in sets]})


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 1000):
            part = batch.iloc[i:i + 1000]
            yield pd.DataFrame({"node": part["node"].array,
                                "shingles": [shingle_set(t, WORDS).view(np.int64) for t in part["text"]]})


def _rarest(counters) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The rarest shingles of each set, of which two similar sets have at least one in common.

    With shingles in one order for all sets, the first common one has the whole intersection behind it,
    so it is among the first quarter and one. Shingles alone in their counter are in no other set.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i:i + 1000]
                firsts, places = [], []
                for shingles in part["shingles"]:
                    seen = counters.value[shingles % CELLS]
                    order = np.lexsort((shingles, seen))[:len(shingles) * (100 - SIMILARITY) // 100 + 1]
                    place = np.flatnonzero(seen[order] > 1)
                    firsts.append(shingles[order[place]])
                    places.append(place)
                at = np.repeat(np.arange(len(part)), list(map(len, firsts)))
                yield pd.DataFrame({"shingle": np.concatenate(firsts), "node": part["node"].array[at], "group": part["group"].array[at],
                                    "size": part["shingles"].map(len).to_numpy()[at], "place": np.concatenate(places)})

    return run


def row_key():
    """128 bits that tell rows apart by id and text."""
    return F.unhex(F.md5(F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text")))


def _links(scratch: Scratch, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed links (a, b) between members of different groups and the hubs of their bucket.

    `members` has bucket, node and the group of the node so far.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    shared = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("shared"))
    hubs = (members.join(shared, "node").groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(HUBS)).alias("part"))
            .agg(F.max(F.struct("shared", "node", "group")).alias("hub")))
    pairs = (members.join(hubs, "bucket").where(F.col("group") != F.col("hub.group"))
             .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct())
    return _confirmed(scratch, pairs, sets)


def _confirmed(scratch: Scratch, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""
    common = F.size(F.array_intersect("a_set", "b_set"))
    both = F.size("a_set") + F.size("b_set") - common
    return scratch.keep("links", pairs
                        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
                        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
                        .where(100 * common >= SIMILARITY * both).select("a", "b"))


def _remaining_links(scratch: Scratch, members: DataFrame, sets: DataFrame) -> DataFrame:
    """All links (a, b) between different groups of `members` that still have a bucket in common."""
    mixed = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    left = scratch.keep("unlinked", members.join(mixed, "bucket", "left_semi").select("node", "group").distinct())
    left_sets = sets.join(left, "node")
    cells = (left_sets.select(F.explode("shingles").alias("shingle"))
             .groupBy(F.pmod("shingle", F.lit(CELLS)).cast("int").alias("cell")).agg(F.count("*").alias("n")).toArrow())
    counters = np.zeros(CELLS, dtype=np.int64)
    counters[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    rarest = scratch.keep("rarest", left_sets.select("node", "group", "shingles").mapInPandas(
        _rarest(scratch.spark.sparkContext.broadcast(counters)), "shingle long, node binary, group binary, size long, place long"))

    # Of two similar sets the smaller one has the first common shingle among its rarest seventh and one, so
    # only those look for larger sets. The largest group of a shingle meets the others, never itself.
    largest = (rarest.groupBy("shingle", "group").agg(F.count("*").alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", F.col("top.group").alias("largest")))
    shared = rarest.join(largest, "shingle").withColumn("in_largest", F.col("group") == F.col("largest"))
    seeking = shared.where(f"{100 + SIMILARITY} * place <= {100 - SIMILARITY} * size")
    behind = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    similar = ((F.col("a.size") <= F.col("b.size")) & (F.col("a.group") != F.col("b.group"))
               & ((100 + SIMILARITY) * behind >= SIMILARITY * (F.col("a.size") + F.col("b.size"))))
    pairs = [seeking.where(small).alias("a").join(shared.where(large).alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & similar)
             .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
             for small, large in (("not in_largest", "true"), ("in_largest", "not in_largest"))]
    pairs = pairs[0].union(pairs[1]).distinct()
    return _confirmed(scratch, pairs, sets)


def _regrouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    return (members.join(groups, members["node"] == groups["node"], "left")
            .select("bucket", members["node"], F.coalesce("new_group", members["node"]).alias("group")))


def duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, row_key, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles (all words, if there are fewer) have
    an intersection of at least 75 percent of their union. component_id is the smallest doc_id that
    links lead to, and kept marks the rows with that id. Texts that are NULL or without words are
    linked with nothing. Rows without an id can link others, and get a NULL component only where
    no linked row has an id.
    """
    scratch = Scratch(spark)
    signed = scratch.keep("signatures", docs.select(F.col("doc_id").cast("string"), row_key().alias("row_key"), "text").mapInPandas(
        _signed, "doc_id string, row_key binary, n_shingles long, node binary, bands array<long>")
        .withColumn("doc_id", F.col("doc_id").cast("bigint")))

    # Equal sets are one node, whatever their number.
    nodes = scratch.keep("nodes", signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("bands").alias("bands")))
    in_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = scratch.keep("members", in_buckets.join(shared, "bucket").withColumn("group", F.col("node")))
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "row_key")
    sets = scratch.keep_by("node", "sets", docs.select(row_key().alias("row_key"), "text").join(wanted, "row_key")
                           .select("node", "text").mapInPandas(_listed, "node binary, shingles array<long>")
                           .dropDuplicates(["node"]))

    links, groups, candidates = None, None, members
    while True:
        found = _links(scratch, members, sets)
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        groups = connected_components(scratch, links).withColumnRenamed("component", "new_group")
        regrouped = _regrouped(members, groups)
        # The largest group of each bucket has had its hubs; the others go on among themselves.
        per_group = regrouped.groupBy("bucket", "group").agg(F.count("*").alias("n"))
        largest = per_group.groupBy("bucket").agg(F.max(F.struct("n", "group")).alias("top"), F.count("*").alias("groups"))
        open_buckets = largest.where("groups > 2").select("bucket", F.col("top.group").alias("done"))
        members = scratch.keep("members", regrouped.join(open_buckets, "bucket").where("group != done").drop("done"))
    found = _remaining_links(scratch, candidates if groups is None else _regrouped(candidates, groups), sets)
    if not found.isEmpty():
        links = found if links is None else links.unionByName(found)
        groups = connected_components(scratch, links).withColumnRenamed("component", "new_group")

    if groups is None:
        grouped = nodes.select("node", F.col("doc_id").alias("component_id"))
    else:
        labelled = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn(
            "new_group", F.coalesce("new_group", "node"))
        least = labelled.groupBy("new_group").agg(F.min("doc_id").alias("component_id"))
        grouped = labelled.join(least, "new_group").select("node", "component_id")
    return (signed.drop("bands").join(grouped, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "row_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return duplicate_groups(spark, documents(spark, source_dir)).drop("row_key")


def deduplicated(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all columns of `docs`.

    The row with the smallest id stays. Of repeated rows one stays; rows without words or without
    an id stay once for each text.
    """
    kept = duplicate_groups(spark, docs).where("kept").select(F.col("row_key").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
