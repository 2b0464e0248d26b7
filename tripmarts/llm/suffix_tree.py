"""Language-model scores of whole documents from a probabilistic suffix tree.

The tree predicts the next byte of a text written as lower-cased words, each followed by a space,
and one end mark. Its contexts have variable length: a longer context is kept only when it is
frequent enough and its next-byte distribution diverges from that of its suffix by more than the
cost of storing it. Kept distributions are smoothed towards their suffix, down to a uniform root,
and a text is scored from the longest kept suffix at every byte. Every different context with its next
byte is looked up in the tree once. Tasks that score texts hold the results of the frequent ones; those
of the rarer ones, which grow with the corpus, stay in a stored table and are joined.

A word-count baseline is scored beside it, from the exact counts of all learned words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.storage import Scratch, documents
from tripmarts.llm.text import U64, mix, words

DEPTH = 6
"""Longest context in bytes; a context and its next byte fit one 64-bit key."""

LEAST_COUNT = 8
"""Least number of times a kept context was seen, at every size of the corpus: more text, more contexts."""

SENT_ROWS = 1 << 21
"""Most next-byte counts of the tree that are sent to every task; those of rarer contexts are joined."""

MARKS = 1 << 27
"""Bits that tell a task where a rarer context may apply; contexts that share theirs cost needless lookups only."""

SENT_SHARE = 2.0 ** -24
"""Least share of all learned positions that sends a position's probability to every task. A share bounds what is
sent, and leaves the same part of the positions to be joined at every size of the corpus."""

FREQUENT_WORDS = 1 << 19
"""Most words whose counts are sent to every task; the counts of all others are joined."""

END = 10
"""Byte of the end mark; white space cannot be part of a word."""

SLICE_ROWS = 256
"""Most texts that are split at a time; the place of a text among them fits one byte."""

SLICE_BYTES = 1 << 20
MERGE_KEYS = 3 << 20
SENT_COUNTS = 1 << 18


def encoded(tokens: list[bytes]) -> bytes:
    """A text as the tree reads it, after DEPTH end marks as the context of its first byte."""
    return b"\n" * DEPTH + b" ".join([*tokens, b"\n"])


def _few_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words take many times the memory of their text, so few texts are split at a time."""
    for batch in batches:
        for i in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[i:i + SLICE_ROWS]


def _slices(texts: list[list[bytes]]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for tokens in texts:
        held.append(encoded(tokens))
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def token_hashes(tokens: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each token, made for all of them in one call."""
    flat = np.empty(len(tokens), dtype=object)
    flat[:] = tokens
    return pd.util.hash_array(flat, categorize=False)


def context_keys(texts: list[bytes]) -> np.ndarray:
    """The DEPTH bytes before every position of each text, the nearest first, and the byte there, packed."""
    joined = b"".join([*texts, b"\n"])
    data = np.frombuffer(joined, dtype=np.uint8)[:-1]
    # Eight bytes from each place on, the last one highest: the context, the byte after it and one more.
    windows = np.ndarray(len(data) - DEPTH, dtype="<u8", buffer=joined, strides=(1,))
    keys = (windows << U64(16) >> U64(8)) | data[DEPTH:]
    starts = np.cumsum([0, *map(len, texts[:-1])])
    inside = np.ones(len(data), dtype=bool)
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[inside[DEPTH:]]


class _Counts:
    """Counts of 64-bit keys, summed whenever MERGE_KEYS of them have come together."""

    def __init__(self, kind: int):
        self.kind, self.parts, self.size = kind, [], 0

    def add(self, keys: np.ndarray, times: int = 1) -> Iterator[pd.DataFrame]:
        keys, n = np.unique(keys, return_counts=True)
        self.parts.append((keys, n * times))
        self.size += len(self.parts[-1][0])
        if self.size >= MERGE_KEYS:
            self._merge()
            if self.size >= MERGE_KEYS * 3 // 4:
                yield from self.rest()

    def _merge(self) -> None:
        keys, n = map(np.concatenate, zip(*self.parts))
        order = np.argsort(keys, kind="stable")  # merges the parts, which are sorted
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.parts, self.size = [(keys[first], np.add.reduceat(n, first))], len(first)

    def rest(self) -> Iterator[pd.DataFrame]:
        if self.parts:
            self._merge()
            keys, n = self.parts[0]
            for i in range(0, len(keys), SENT_COUNTS):
                yield pd.DataFrame({"kind": np.int32(self.kind), "key": keys[i:i + SENT_COUNTS].view(np.int64),
                                    "n": n[i:i + SENT_COUNTS]})
        self.parts, self.size = [], 0


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of words (kind 0) and of contexts with their next byte (kind 1); those of held-out texts count 0."""
    tokens, contexts = _Counts(0), _Counts(1)
    for batch in _few_rows(batches):
        for held_out, group in batch.groupby("held_out"):
            texts = [words(t) for t in group["text"]]
            if not held_out:
                yield from tokens.add(token_hashes([w for t in texts for w in (*t, b"\n")]))
            for part in _slices(texts):
                yield from contexts.add(context_keys(part), 0 if held_out else 1)
    yield from tokens.rest()
    yield from contexts.rest()


def kept_contexts(scratch: Scratch, grams: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Next-byte counts (depth, context, gram, n, total) of the contexts that the tree keeps.

    `grams` has packed contexts with their next byte and counts. A context stays if it was seen
    `least_count` times and the log-likelihood it gains over its suffix exceeds the number of its
    next bytes, the gain that chance alone would give it (Akaike's criterion).
    """
    context = F.expr("shiftright(key, 8 * (7 - depth))").alias("context")
    by_depth = scratch.keep("contexts", grams.select(F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth"), "key", "n")
                            .groupBy("depth", context, F.col("key").bitwiseAND(255).alias("next"))
                            .agg(F.sum("n").alias("n")))
    frequent = (by_depth.groupBy("depth", "context").agg(F.sum("n").alias("total"), F.count("*").alias("next_bytes"))
                .where((F.col("total") >= least_count) | (F.col("depth") == 0)))
    rows = scratch.keep("frequent_contexts", by_depth.join(frequent, ["depth", "context"]))
    suffix = rows.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("suffix"), "next",
                         (F.col("n") / F.col("total")).alias("suffix_p"))
    gains = (rows.where("depth > 0").withColumn("suffix", F.shiftright("context", 8)).join(suffix, ["depth", "suffix", "next"])
             .groupBy("depth", "context")
             .agg(F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("suffix_p"))).alias("gain"),
                  F.first("next_bytes").alias("next_bytes"))
             .where(F.col("gain") > F.col("next_bytes")).select("depth", "context"))
    columns = ["depth", "context", F.shiftleft("context", 8).bitwiseOR(F.col("next")).alias("gram"), "n", "total"]
    return scratch.keep("tree", rows.join(gains, ["depth", "context"], "left_semi").select(*columns)
                        .unionByName(rows.where("depth = 0").select(*columns)))


def _bits(depth: int, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two of the MARKS bits for each context."""
    hashed = mix(context + (U64(depth + 1) << U64(56)))
    return hashed % U64(MARKS), (hashed >> U64(32)) % U64(MARKS)


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The marks of contexts, as 64-bit words with their place."""
    for batch in batches:
        depth, context = batch["depth"].to_numpy(), batch["context"].to_numpy().astype(U64)
        for d in np.unique(depth):
            mark = np.concatenate(_bits(int(d), context[depth == d]))
            yield pd.DataFrame({"place": (mark >> U64(6)).astype(np.int64),
                                "bits": (U64(1) << (mark & U64(63))).view(np.int64)})


class SuffixTree:
    """Kept contexts by depth, each with the counts of its next bytes, smoothed towards its suffix.

    A context of `total` positions and `kinds` different next bytes gives a byte that followed it
    n times the probability (n + kinds * p) / (total + kinds), p being that of its longest kept
    suffix. Below the root every byte is equally likely.
    """

    def __init__(self, depth: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.levels = []
        for d in range(DEPTH + 1):
            grams, counts = gram[depth == d].astype(U64), n[depth == d].astype(np.float64)
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order]
            contexts, first, kinds = np.unique(grams >> U64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(counts, first) if len(first) else counts
            self.levels.append((contexts, total, kinds, grams, counts))

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each packed key after the bytes before it; fastest on sorted keys."""
        p = np.full(len(keys), 1 / 256)
        for d, (contexts, total, kinds, grams, counts) in enumerate(self.levels):
            if not len(contexts):
                continue
            context = keys >> U64(8 * (7 - d))
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            kept = np.flatnonzero(contexts[at] == context)
            at, gram = at[kept], (context[kept] << U64(8)) | (keys[kept] & U64(255))
            place = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            n = np.where(grams[place] == gram, counts[place], 0)
            p[kept] = (n + kinds[at] * p[kept]) / (total[at] + kinds[at])
        return p


def _known_scores(known: np.ndarray, log_p: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum of the known log10 probabilities of each text, and the keys of its other positions.

    `known` is sorted and ends with a key above all others. Positions are sorted too, so that every
    different key is looked up once, near the one before it.
    """
    keys = context_keys(texts) << U64(8)
    keys |= np.repeat(np.arange(len(texts), dtype=U64), [len(t) - DEPTH for t in texts])
    keys.sort()
    text = keys.astype(np.uint8)
    keys >>= U64(8)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    times = np.diff(first, append=len(keys))
    different = keys[first]
    place = np.searchsorted(known, different)
    is_known = known[place] == different
    scores = np.bincount(text, np.repeat(np.where(is_known, log_p[place], 0.0), times), len(texts))
    left_open = np.flatnonzero(np.repeat(~is_known, times))
    left_open = left_open[np.argsort(text[left_open], kind="stable")]
    ends = np.cumsum(np.bincount(text[left_open], minlength=len(texts)))
    return scores, np.split(keys[left_open].view(np.int64), ends[:-1])


def _sent_probabilities(model):
    """Probability of each key by the sent tree, and a bit for each depth at which a rarer context may apply."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, marks = model.value
        for batch in batches:
            keys, depths = batch["key"].to_numpy().astype(U64), np.zeros(len(batch), dtype=np.int32)
            for d in range(1, DEPTH + 1) if marks.any() else ():
                one, two = (marks[bit >> U64(6)] >> (bit & U64(63)) for bit in _bits(d, keys >> U64(8 * (7 - d))))
                depths |= (one & two & U64(1)).astype(np.int32) << d
            yield pd.DataFrame({"key": batch["key"], "n": batch["n"], "p": tree.probabilities(keys), "depths": depths})

    return run


def _scorer(sent, frequent_keys: np.ndarray, frequent_counts: np.ndarray, learned: int, distinct: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_keys, log_p = sent.value
        frequent = pd.Index(frequent_keys)
        log_frequent = np.log10((frequent_counts + 0.1) / (learned + 0.1 * (distinct + 1)))
        for batch in _few_rows(batches):
            texts = [[*words(t), b"\n"] for t in batch["text"]]
            flat = token_hashes([w for t in texts for w in t])
            owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
            found = frequent.get_indexer(flat)
            known = found >= 0
            rare = np.split(flat[~known].view(np.int64), np.cumsum(np.bincount(owner[~known], minlength=len(texts)))[:-1])
            parts = [_known_scores(known_keys, log_p, part) for part in _slices([t[:-1] for t in texts])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"].array,
                "n_tokens": np.array(list(map(len, texts)), dtype=np.int64),
                "n_known": np.bincount(owner[known], minlength=len(texts)),
                "base_score": np.bincount(owner[known], weights=log_frequent[found[known]], minlength=len(texts)),
                "score": np.concatenate([scores for scores, _ in parts]),
                "rare": rare,
                "left_open": [keys for _, split in parts for keys in split]})

    return run


def _sent_classes(rows: DataFrame, size_class: Column, most: int) -> tuple[pd.DataFrame, Column]:
    """Rows and sum of n in each size class, and a condition for the largest classes that have at most `most` rows."""
    classes = (rows.groupBy(size_class.alias("size")).agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
               .orderBy(F.desc("size")).toPandas())
    sent = classes["size"][classes["rows"].cumsum() <= most]
    return classes, size_class >= F.lit(int(sent.min()) if len(sent) else 1 << 30)


def _log_probabilities(scratch: Scratch, grams: DataFrame, rarer: DataFrame, sent_probabilities) -> DataFrame:
    """The log10 probability (key, n, log_p) of every different key, whatever the number of its positions.

    Its probability by the sent tree is where the smoothing of the rarer contexts starts.
    """
    keys = scratch.keep("keys", grams.select("key", "n").mapInPandas(sent_probabilities, "key long, n long, p double, depths int"))
    contexts = (rarer.groupBy("depth", "context")
                .agg(F.first("total").alias("total"), F.count("*").alias("kinds"),
                     F.map_from_entries(F.collect_list(F.struct(F.col("gram").bitwiseAND(255), "n"))).alias("next")))
    n = F.coalesce(F.try_element_at("next", F.col("key").bitwiseAND(255)), F.lit(0))
    marked = F.expr(f"filter(sequence(1, {DEPTH}), d -> getbit(depths, d) = 1)")
    steps = (keys.where("depths != 0").select("key", F.explode(marked).alias("depth"))
             .withColumn("context", F.expr("shiftright(key, 8 * (7 - depth))"))
             .join(contexts, ["depth", "context"])
             .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("depth", n.alias("n"), "total", "kinds"))).alias("steps")))
    smoothed = F.aggregate("steps", F.col("p"), lambda p, s: (s["n"] + s["kinds"] * p) / (s["total"] + s["kinds"]))
    return scratch.keep("log_probabilities", keys.join(steps, "key", "left")
                        .select("key", "n", F.log10(F.coalesce(smoothed, "p")).alias("log_p")))


def score_documents(spark: SparkSession, docs: DataFrame, learn: Column, sent_rows: int = SENT_ROWS) -> DataFrame:
    """Scores every document; the tree and the word counts come from the rows where `learn` holds.

    Returns one row per row of `docs` (repeated rows included): doc_id, held_out, n_tokens (words
    and the end), n_known (tokens that were learned), train_tokens, base_score and score, both
    log10 probabilities. A NULL text counts as empty and has only its end; a row for which `learn`
    is NULL is held out. With no learned text at all every byte is equally likely. `sent_rows`
    bounds the part of the tree that every task holds, not the tree, and does not alter scores.
    """
    scratch = Scratch(spark)
    docs = docs.select(F.col("doc_id").cast("string"), "text", (~F.coalesce(learn, F.lit(False))).alias("held_out"))
    counts = scratch.keep("counts", docs.select("text", "held_out")
                          .mapInPandas(_counted, "kind int, key long, n long")
                          .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    vocabulary, grams = counts.where("kind = 0"), counts.where("kind = 1")

    # A suffix is at least as frequent as its context, so the sent part of the tree holds every suffix it needs.
    tree = kept_contexts(scratch, grams.where("n > 0"))
    _, is_large = _sent_classes(tree, F.floor(4 * F.log2("total")), sent_rows)
    is_sent = is_large | (F.col("depth") == 0)
    rarer = tree.where(~is_sent)
    sent = tree.where(is_sent).select("depth", "gram", "n").toArrow()
    marked = (rarer.select("depth", "context").distinct().mapInPandas(_marks, "place long, bits long")
              .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    marks = np.zeros(MARKS // 64, dtype=U64)
    marks[marked["place"].to_numpy()] = marked["bits"].to_numpy().astype(np.int64).view(U64)
    model = spark.sparkContext.broadcast((SuffixTree(*(sent[c].to_numpy() for c in ("depth", "gram", "n"))), marks))
    log_p = _log_probabilities(scratch, grams, rarer, _sent_probabilities(model))
    model.unpersist()
    positions = sent["n"].to_numpy()[sent["depth"].to_numpy() == 0].sum()
    is_known = F.col("n") >= max(1.0, float(positions) * SENT_SHARE)
    known = log_p.where(is_known).select("key", "log_p").toArrow()
    known_keys = known["key"].to_numpy().astype(np.int64).view(U64)
    order = np.argsort(known_keys)
    known = spark.sparkContext.broadcast((np.append(known_keys[order], ~U64(0)), np.append(known["log_p"].to_numpy()[order], 0.0)))

    size_class = F.floor(4 * F.log2("n"))
    classes, is_frequent = _sent_classes(vocabulary, size_class, FREQUENT_WORDS)
    learned, distinct = int(classes["n"].sum()), int(classes["rows"].sum())
    frequent = vocabulary.where(is_frequent).select("key", "n").toArrow()
    run = _scorer(known, frequent["key"].to_numpy().astype(np.int64).view(U64), frequent["n"].to_numpy().astype(np.float64),
                  learned, distinct)
    scored = scratch.keep("scored", docs.mapInPandas(
        run, "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
             "rare array<long>, left_open array<long>").withColumn("row", F.monotonically_increasing_id()))

    weight = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / (learned + 0.1 * (distinct + 1)))
    rare = (scored.select("row", F.explode("rare").alias("key"))
            .join(vocabulary.where(~is_frequent).select("key", "n"), "key", "left")
            .groupBy("row").agg(F.sum(weight).alias("rare_score"), F.count("n").alias("rare_known")))
    left_open = (scored.select("row", F.explode("left_open").alias("key")).join(log_p.where(~is_known), "key")
                 .groupBy("row").agg(F.sum("log_p").alias("open_score")))
    return scored.join(rare, "row", "left").join(left_open, "row", "left").select(
        F.col("doc_id").cast("bigint"), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(learned).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("open_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all documents with a model of nine tenths of them, dealt by a checksum of the id."""
    return score_documents(spark, documents(spark, source_dir), F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
