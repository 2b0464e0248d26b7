"""Documents that hold copies of benchmark items, edited ones included.

Runs of SEED words of the benchmark that chance hardly ever makes are looked up in every document.
Where one occurs, the item is aligned with the words around it by Smith-Waterman, so that replaced,
added and missing words only lower the score. Chance is judged from how common the single words of
a run are in the corpus, not from how often the run occurs: a leaked passage may be frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.near_duplicates import row_key
from tripmarts.llm.storage import Scratch, documents
from tripmarts.llm.text import bare_words, ngram_hashes, word_hashes
from tripmarts.sources.tables import read_table

SEED = 3
CHANCE = 1e-7
"""Most occurrences per word of text that a seed may have by chance; the rarest third of an item's
runs are seeds in any case."""

LEAST_SCORE = 0.5
"""Least alignment score, as a part of that of a full copy."""

LEAST_WORDS = 5
"""Shorter items may be in any text, so only a document that is such an item as a whole holds a copy."""

BLOCK_WORDS = 2_000_000
"""Words of the benchmark that are held against the documents at once."""


def alignment(item: np.ndarray, text: np.ndarray) -> float:
    """Best local alignment as a part of a full copy's: 2 for an equal word, -1 for any edit."""
    row, best = np.zeros(len(text) + 1), 0.0
    steps = np.arange(len(text) + 1)
    for word in item:
        moved = np.zeros_like(row)
        moved[1:] = np.maximum(row[:-1] + np.where(text == word, 2.0, -1.0), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(moved + steps) - steps, 0)
        best = max(best, row.max())
    return best / (2 * len(item))


class Items:
    """A block of benchmark items with the seeds that find them."""

    def __init__(self, ids: list[int], texts: list[str], share: dict[int, float]):
        items = [(i, word_hashes(bare_words(t))) for i, t in zip(ids, texts)]
        self.short: dict[bytes, list[int]] = {}
        for i, item in items:
            if 0 < len(item) < LEAST_WORDS:
                self.short.setdefault(item.tobytes(), []).append(i)
        self.ids = [i for i, item in items if len(item) >= LEAST_WORDS]
        self.words = [item for _, item in items if len(item) >= LEAST_WORDS]
        seeds, owners, places = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=int)], [np.empty(0, dtype=int)]
        for i, item in enumerate(self.words):
            runs = ngram_hashes(item, SEED)
            chance = np.array([share.get(int(h), 0.0) for h in item])
            chance = np.prod([chance[k:k + len(runs)] for k in range(SEED)], axis=0)
            rare = chance <= max(CHANCE, np.sort(chance)[(len(runs) - 1) // 3])
            seeds.append(runs[rare])
            owners.append(np.full(rare.sum(), i))
            places.append(np.flatnonzero(rare))
        order = np.argsort(np.concatenate(seeds), kind="stable")
        self.seeds, self.owners, self.places = (np.concatenate(x)[order] for x in (seeds, owners, places))

    def found(self, text: str | None) -> list[tuple[int, float, int]]:
        """Item id, score and first word of the best copy of each item in a text."""
        tokens = word_hashes(bare_words(text))
        whole = [(i, 1.0, 0) for i in self.short.get(tokens.tobytes(), [])] if len(tokens) < LEAST_WORDS else []
        runs = ngram_hashes(tokens, SEED)
        low, high = np.searchsorted(self.seeds, runs), np.searchsorted(self.seeds, runs, side="right")
        hit = np.flatnonzero(high > low)
        if not len(hit):
            return whole
        at = np.repeat(hit, high[hit] - low[hit])
        seed = np.concatenate([np.arange(low[h], high[h]) for h in hit])
        best: dict[int, tuple[float, int]] = {}
        # Seeds of an item that agree on where it begins, give or take its edits, share one alignment.
        tried: dict[int, int] = {}
        for begin, item in sorted(set(zip((at - self.places[seed]).tolist(), self.owners[seed].tolist()))):
            slack = len(self.words[item]) // 4 + 2
            if item in tried and begin - tried[item] <= slack // 2:
                continue
            tried[item] = begin
            first = max(0, begin - slack)
            score = alignment(self.words[item], tokens[first:begin + len(self.words[item]) + 2 * slack])
            if score > best.get(item, (0.0, 0))[0]:
                best[item] = (score, max(0, begin))
        return whole + [(self.ids[i], score, first) for i, (score, first) in best.items() if score >= LEAST_SCORE]


def _word_counts(vocabulary: np.ndarray):
    """Counts of the benchmark's words, and of all words under the key of no word."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, total = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                tokens = word_hashes(bare_words(text))
                at = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
                counts += np.bincount(at[vocabulary[at] == tokens], minlength=len(vocabulary))
                total += len(tokens)
        yield pd.DataFrame({"place": np.arange(-1, len(vocabulary)), "n": np.r_[total, counts]})

    return run


def _found(items):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, key, *copy) for doc, key, text in zip(batch["doc_id"], batch["row_key"], batch["text"])
                    for copy in items.value.found(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "row_key", "item_id", "similarity", "first_word"])

    return run


def leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds a copy of.

    Returns doc_id, row_key, item_id, similarity (0.5 to 1) and first_word, the place of the copy.
    NULL texts hold nothing; items that are NULL or without words are in nothing, and items of fewer
    than five words only in documents without other words. Repeated
    rows give repeated results. The benchmark may be large: it is taken in blocks of bounded size.
    """
    length = F.size(F.split(F.trim(F.col("text")), r"\s+"))
    items = benchmark.where("text is not null").select("item_id", "text", length.alias("n"))
    blocks = max(1, math.ceil((items.agg(F.sum("n")).first()[0] or 0) / BLOCK_WORDS))
    parts = []
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        held = held[[len(bare_words(t)) > 0 for t in held["text"]]]
        if held.empty:
            continue
        vocabulary = np.unique(np.concatenate([word_hashes(bare_words(t)) for t in held["text"]]))
        counts = (docs.select("text").mapInPandas(_word_counts(vocabulary), "place int, n long")
                  .groupBy("place").agg(F.sum("n").alias("n")).toPandas().set_index("place")["n"])
        total = max(int(counts.get(-1, 0)), 1)
        share = {int(w): counts.get(i, 0) / total for i, w in enumerate(vocabulary)}
        found = spark.sparkContext.broadcast(Items(held["item_id"].tolist(), held["text"].tolist(), share))
        parts.append(docs.select(F.col("doc_id").cast("string"), row_key().alias("row_key"), "text").mapInPandas(
            _found(found), "doc_id string, row_key binary, item_id long, similarity double, first_word long")
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], "doc_id long, row_key binary, item_id long, similarity double, first_word long")
    return reduce(DataFrame.unionByName, parts)


def decontaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all their columns."""
    found = Scratch(spark).keep("leaks", leaks(spark, docs, benchmark)).select(F.col("row_key").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(found, "_key", "left_anti").drop("_key")


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All copies of benchmark items in the documents."""
    return leaks(spark, documents(spark, source_dir), read_table(spark, source_dir, "benchmark")).drop("row_key")
