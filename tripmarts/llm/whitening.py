"""Whitening of embeddings from exact sums.

Entries become whole numbers. In each block of rows they are shifted to start at 0 and cut into bits, and
each bit of a dimension is packed over the rows into 64-bit words. The set bits that two such planes have
in common, weighted by their places, add up to the exact product of two dimensions. Products and sums are
added as whole numbers over all blocks and centred before anything is rounded, so a large mean costs no
digits. The components are the eigenvectors of that covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.strata import without
from tripmarts.llm.text import U64
from tripmarts.sources.tables import read_table

STEPS = 64
"""Whole numbers that an entry of 1.0 is worth."""

COMPONENTS = 32
"""Most components that a vector is projected on."""

BLOCK = 8192
"""Rows whose bits are packed at once."""

LARGEST = 2.0 ** 40
"""Entries of this size or more are refused: their sums would not fit the 38 digits of a decimal."""


def usable(vector: str) -> Column:
    """Whether a vector has entries, none of them NULL or not finite."""
    infinite = [float("inf"), float("-inf")]
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | v.isin(*infinite))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def whole(vectors: list) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    if len({len(v) for v in vectors}) > 1:
        raise ValueError("the vectors differ in length")
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    if np.abs(rows).max(initial=0) >= LARGEST:
        raise ValueError("an entry is too large to be counted exactly")
    return np.floor(STEPS * rows).astype(np.int64)


def bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Words of 64 rows for each dimension and bit; `shifted` has no negative number."""
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-len(shifted) // 64) * 64, shifted.shape[1]), dtype=np.int64)
    padded[:len(shifted)] = shifted
    planes = np.stack([np.packbits(((padded >> b) & 1).astype(np.uint8), axis=0) for b in range(bits)], axis=2)
    return np.ascontiguousarray(planes.transpose(1, 2, 0)).view(U64)


def products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each dimension and of the product of each two, as exact whole numbers of any size."""
    low = rows.min(0)
    shifted = rows - low
    planes = bit_planes(shifted)
    width, bits, words = planes.shape
    flat = planes.reshape(-1, words)
    common = np.zeros((len(flat), len(flat)), dtype=np.int64)
    for i, plane in enumerate(flat):
        common[i, i:] = np.bitwise_count(plane & flat[i:]).sum(1)
    common = np.triu(common) + np.triu(common, 1).T
    kind = np.int64 if 2 * bits + len(rows).bit_length() < 62 else object
    weights = np.array([1 << b for b in range(bits)], dtype=kind)
    by_bit = common.astype(kind).reshape(-1, bits) @ weights
    cross = (by_bit.reshape(width, bits, width).transpose(0, 2, 1) @ weights).astype(object)
    sums, low, n = shifted.sum(0).astype(object), low.astype(object), len(rows)
    return sums + n * low, cross + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    count, sums, cross = 0, 0, 0
    for batch in batches:
        for i in range(0, len(batch), BLOCK):
            rows = whole(batch["vector"].iloc[i:i + BLOCK].to_list())
            if count and rows.shape[1] != len(sums):
                raise ValueError("the vectors differ in length")
            s, c = products(rows)
            count, sums, cross = count + len(rows), sums + s, cross + c
    if count:
        first, second = np.triu_indices(len(sums))
        yield pd.DataFrame({"width": len(sums), "a": np.r_[-1, np.full(len(sums), -1), first],
                            "b": np.r_[-1, np.arange(len(sums)), second],
                            "total": [Decimal(v) for v in (count, *sums, *cross[first, second])]})


@dataclass
class Whitening:
    """Counts, exact sums, and components by falling variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Count times the distance of each entry from its mean, exact."""
        largest = max(int(np.abs(rows).max(initial=0)), 1)
        kind = np.int64 if 2 * largest * self.count < 1 << 62 else object
        return rows.astype(kind) * self.count - self.sums.astype(kind)

    def apply(self, rows: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Squared deviation of each row over all dimensions, exact, and its whitened components."""
        far = self.deviations(rows)
        small = far.dtype != object and int(np.abs(far).max(initial=0)) ** 2 * max(far.shape[1], 1) < 1 << 62
        squares = (far if small else far.astype(object)) ** 2
        centred = far.astype(np.float64) / self.count
        return squares.sum(1).tolist(), centred @ self.directions / np.sqrt(self.variances)


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Learns from every usable vector of `column`; None if there is none.

    What reaches the driver is one number for each two dimensions, whatever the number of vectors.
    Directions without variance have no component.
    """
    rows = vectors.where(usable(column)).select(F.col(column).alias("vector"))
    found = (rows.mapInPandas(_scatter, "width int, a int, b int, total decimal(38,0)")
             .groupBy("width", "a", "b").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect())
    widths = {r["width"] for r in found}
    if not widths:
        return None
    if len(widths) > 1:
        raise ValueError(f"the vectors have different lengths: {sorted(widths)}")
    width, count = widths.pop(), 0
    sums, cross = np.zeros(width, dtype=object), np.zeros((width, width), dtype=object)
    for r in found:
        if r["b"] < 0:
            count = int(r["total"])
        elif r["a"] < 0:
            sums[r["b"]] = int(r["total"])
        else:
            cross[r["a"], r["b"]] = cross[r["b"], r["a"]] = int(r["total"])
    covariance = ((count * cross - np.outer(sums, sums)) / count ** 2).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > variances.max() * width * np.finfo(np.float64).eps]
    variances, directions = variances[order], directions[:, order]
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0)
    return Whitening(count, sums, directions, variances, variances / max(np.trace(covariance), 1e-300), float(error))


def whitened(vectors: DataFrame, column: str, model: Whitening | None) -> DataFrame:
    """The rows with a usable vector, with `deviation` and `components` added.

    deviation is the sum over all dimensions of the square of count times the distance from the mean,
    in the whole numbers of the fit. components holds the projections by falling variance, each divided
    by its standard deviation; over the vectors of the fit their covariance is the identity. Vectors that
    are NULL, empty or hold NULL or non-finite entries are left out, repeated rows are worked alike, and
    input columns with the names of the results are replaced. Only the vectors go to Python.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            squares, projected = model.apply(whole(batch.to_list())) if len(batch) else ([], [])
            yield pd.DataFrame({"deviation": pd.Series(map(Decimal, squares), dtype=object), "components": list(projected)})

    kept = [F.col(f"`{c}`") for c in without(vectors, ("deviation", "components"))]
    added = "struct<deviation:decimal(38,0),components:array<double>>"
    rows = vectors.where(usable(column) if model else F.lit(False))
    # A filter on the results may not be moved before them, where it would whiten every vector twice.
    project = F.pandas_udf(run, added).asNondeterministic()
    return rows.select(*kept, project(F.col(column)).alias("_white")).select(*kept, "_white.*")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding, one row for each of its leading components."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    model = fit(vectors, "embedding")
    explained = [] if model is None else model.explained.tolist()
    share = F.element_at(F.array(*map(F.lit, explained or [0.0])), F.col("component"))
    return (whitened(vectors, "embedding", model).select("vec_id", "deviation", F.posexplode("components").alias("at", "whitened"))
            .withColumn("component", F.col("at") + 1)
            .select("vec_id", "component", F.lit(model.count if model else 0).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened", share.alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))
