"""Mixing sources to tempered weights under a token budget.

Each source gets a weight proportional to its share of tokens raised to an exponent between 0 (all
sources alike) and 1 (as they are). The exponent is found by bisection: the evenest mixture that
stays within a repetition limit, or the one that meets a target entropy. A source is then played in
blocks, each a new permutation of all its documents; the last block is cut where the budget ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmarts.llm.storage import Scratch, documents
from tripmarts.llm.strata import slice_of, slices, stratum, without

MAX_PASSES = 2.0
"""Most often that any source is repeated."""


def tempered(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Normalised weights; a source without tokens has none."""
    logs = {k: exponent * math.log(n) for k, n in tokens.items() if n > 0}
    top = max(logs.values(), default=0.0)
    total = sum(math.exp(v - top) for v in logs.values())
    return {k: math.exp(logs[k] - top) / total if k in logs else 0.0 for k in tokens}


def entropy(weights: dict[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def passes(tokens: dict[str, int], exponent: float, budget: float | None) -> dict[str, float]:
    """How often each source is played. Without a budget the least played source is played once."""
    rates = {k: w / tokens[k] if tokens[k] else 0.0 for k, w in tempered(tokens, exponent).items()}
    least = min((r for r in rates.values() if r > 0), default=1.0)
    return {k: r * budget if budget is not None else r / least for k, r in rates.items()}


def _least_exponent(holds: Callable[[float], bool]) -> float:
    """Smallest exponent in [0, 1] from which `holds` is true, or 1 if it never is."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def fitted_exponent(tokens: dict[str, int], max_passes: float = MAX_PASSES, budget: float | None = None,
                    target_entropy: float | None = None) -> float:
    """Exponent that keeps the repetition limit and, if given, no more than the target entropy.

    Lower exponents even the sources out, which raises both the entropy and the repetition of small
    sources. Where a budget exceeds the limit for any exponent, the sources stay as they are.
    """
    slack = 1 + 1e-9
    exponent = _least_exponent(lambda a: max(passes(tokens, a, budget).values(), default=0.0) <= max_passes * slack)
    if target_entropy is not None:
        exponent = max(exponent, _least_exponent(lambda a: entropy(tempered(tokens, a)) <= target_entropy))
    return exponent


def mixed(spark: SparkSession, docs: DataFrame, max_passes: float = MAX_PASSES, budget: float | None = None,
          target_entropy: float | None = None, seed: int = 29) -> DataFrame:
    """The rows of `docs` as often as their source is played, with `block` and `position`.

    Tokens are words between white space. `block` numbers the pass over the source from 0, and
    sorting by `position` (0 to 1) plays all sources side by side. Without a budget every document is
    played at least once; a budget may leave some out. A source's tokens differ from its weight by
    less than one document. Rows without a source are one source; rows without words are played in
    every whole block. Input columns called block or position are replaced.
    """
    scratch = Scratch(spark)
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r]", " "))
    keyed = docs.select(F.struct("*").alias("_row"), stratum("source").alias("_stratum"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_identity"), text.alias("_text"))
    sizes = scratch.keep("sizes", keyed.select("_stratum", "_identity", F.when(F.col("_text") == "", 0).otherwise(
        F.size(F.split("_text", " +"))).cast("bigint").alias("_tokens")))
    totals = {r["_stratum"]: (r["tokens"], r["documents"]) for r in sizes.groupBy("_stratum").agg(
        F.sum("_tokens").alias("tokens"), F.count("*").alias("documents")).collect()}
    tokens = {k: n for k, (n, _) in totals.items()}
    played = passes(tokens, fitted_exponent(tokens, max_passes, budget, target_entropy), budget)
    plan = [(k, int(p + 1e-9), (p - int(p + 1e-9)) * tokens[k], float(p)) if tokens[k] else (k, 1, 0.0, 1.0)
            for k, p in played.items()]
    shares = F.broadcast(spark.createDataFrame(plan, "_stratum string, _whole int, _rest double, _passes double"))

    # Where the last block ends: sums of slices find the slice, a running sum finds the document in it.
    count = slices(sum(n for _, n in totals.values()))
    last = (sizes.join(shares.where("_rest >= 1"), "_stratum").withColumn("_turn", F.xxhash64("_identity", "_whole"))
            .withColumn("_slice", slice_of("_turn", count)))
    in_order = Window.partitionBy("_stratum").orderBy("_slice")
    cut_slices = (last.groupBy("_stratum", "_slice", "_rest").agg(F.sum("_tokens").alias("_sum"))
                  .withColumn("_before", F.sum("_sum").over(in_order) - F.col("_sum"))
                  .where("_before < _rest and _before + _sum >= _rest")
                  .select("_stratum", "_slice", "_before"))
    running = Window.partitionBy("_stratum").orderBy("_turn")
    cuts = (last.join(cut_slices, ["_stratum", "_slice"])
            .withColumn("_before", F.col("_before") + F.sum("_tokens").over(running) - F.col("_tokens"))
            .where("_before < _rest").groupBy("_stratum").agg(F.max("_turn").alias("_cut")).collect())
    ends = {r["_stratum"]: r["_cut"] for r in cuts}
    shares = F.broadcast(spark.createDataFrame([(*row, ends.get(row[0])) for row in plan],
                                               "_stratum string, _whole int, _rest double, _passes double, _cut long"))
    in_last = F.coalesce(F.xxhash64("_identity", "_whole") <= F.col("_cut"), F.lit(False)).cast("int")
    blocks = F.col("_whole") + in_last
    place = F.xxhash64("_identity", "block") / F.lit(2.0 ** 64) + 0.5
    return (keyed.drop("_text").join(shares, "_stratum").where(blocks > 0)
            .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("position", F.least((F.col("block") + place) / F.greatest("_passes", F.lit(1e-12)), F.lit(1.0)))
            .select(*[F.col("_row")[c].alias(c) for c in without(docs, ("block", "position"))], "block", "position"))


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every play of every document: doc_id, source, block and position, for a limit of two passes."""
    return mixed(spark, documents(spark, source_dir)).select("doc_id", "source", "block", "position")
