"""Language of a document by its nearest centroid.

A document is a TF-IDF vector of hashed letter runs (one to three letters, with word borders),
scaled to length one. Each language has several centroids, since a language is written in more
than one way; the centroid with the largest cosine names the language. A document much farther
from that centroid than the labelled documents around it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.storage import documents
from tripmarts.llm.strata import without

FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
CENTROIDS = 4
"""Most centroids of a language."""

SAMPLE = 1500
"""Labelled documents of a language that its centroids are fitted to, on average; letter run
frequencies come from all labelled documents."""

REJECT_BELOW = 0.5
"""Part of the least cosine usual around a centroid that a document must reach."""

FULL_RUNS = 600
"""Letter runs from which that holds in full; a shorter text can only hold few of a language's runs."""

UNKNOWN = "und"
SLICE = 256
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _code_points(text: str | None) -> np.ndarray:
    """Lower-cased letters with single spaces between and around the words."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.concatenate([[32], np.where(_letters()[points], points, 32), [32]]).astype(np.uint32)
    return points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed letter runs, one row per text, and which texts have letters."""
    parts = [_code_points(t) for t in texts]
    points, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), list(map(len, parts)))
    cells = []
    for n in range(1, 4):
        size = len(points) - n + 1
        if size <= 0:
            continue
        hashed = np.full(size, n * 0x27D4EB2F & 0xFFFFFFFF, dtype=np.uint32)
        for i in range(n):
            hashed = (hashed ^ points[i:i + size]) * _FACTORS[i]
            hashed ^= hashed >> np.uint32(15)
        inside = owner[:size] == owner[n - 1:]
        if n == 1:
            inside &= points[:size] != 32
        cells.append(owner[:size][inside] * FEATURES + (hashed[inside] >> np.uint32(32 - FEATURE_BITS)))
    counts = np.bincount(np.concatenate(cells), minlength=len(parts) * FEATURES)
    return counts.reshape(len(parts), FEATURES), np.array([len(p) > 1 for p in parts])


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, total = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for i in range(0, len(batch), SLICE):
            counts, _ = letter_runs(batch["text"].iloc[i:i + SLICE].tolist())
            seen, total = seen + (counts > 0).sum(0), total + len(counts)
    yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "n": np.r_[total, seen]})


def clustered(points: np.ndarray, most: int = CENTROIDS, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids by spherical k-means from far-apart starts, and the cosine usual around each."""
    centres = points.mean(0, keepdims=True)
    centres /= max(np.linalg.norm(centres), 1e-12)
    start = [points[np.argmax(points @ centres[0])]]
    while len(start) < min(most, len(points)):
        start.append(points[np.argmin((points @ np.array(start).T).max(1))])
    centres = np.array(start)
    for _ in range(turns):
        nearest = (points @ centres.T).argmax(1)
        centres = np.array([points[nearest == k].sum(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    cosines = points @ centres.T
    nearest = cosines.argmax(1)
    usual = np.array([np.quantile(cosines[nearest == k, k], 0.01) if (nearest == k).any() else 1.0
                      for k in range(len(centres))])
    return centres, usual


class LanguageCentroids:
    """Fitted centroids: `predict` names the language of texts."""

    def __init__(self, idf: np.ndarray, languages: list[str], centres: np.ndarray, usual: np.ndarray):
        self.idf, self.languages, self.centres, self.usual = idf, np.array([*languages, UNKNOWN], dtype=object), centres, usual

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and rejection of each text; `und` where there are no letters."""
        counts, lettered = letter_runs(texts)
        if not len(self.centres):
            return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts)), ~lettered
        cosines = vectors(counts, self.idf) @ self.centres.T
        best = cosines.argmax(1)
        bar = REJECT_BELOW * self.usual[best] * np.sqrt(np.minimum(1, counts.sum(1) / FULL_RUNS))
        cosine = np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
        return (self.languages[np.where(lettered, best, len(self.centres))], cosine,
                ~lettered | (cosine < bar))


def fit(spark: SparkSession, labelled: DataFrame) -> LanguageCentroids:
    """Fits centroids to text and lang; rows without a language or letters teach nothing."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    found = (labelled.select("text").mapInPandas(_document_frequencies, "feature int, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas().set_index("feature")["n"])
    total = int(found.get(-1, 0))
    idf = np.log((1 + total) / (1 + found.reindex(range(FEATURES), fill_value=0).to_numpy())).astype(np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        parts = [letter_runs(group["text"].iloc[i:i + SLICE].tolist()) for i in range(0, len(group), SLICE)]
        points = np.concatenate([vectors(counts, idf)[lettered] for counts, lettered in parts])
        if not len(points):
            return pd.DataFrame({"lang": [], "centre": [], "usual": []})
        centres, usual = clustered(points)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres), "usual": usual})

    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageCentroids(idf, [], np.zeros((0, FEATURES), dtype=np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE / n))])
    drawn = F.xxhash64("doc_id", "text") / F.lit(2.0 ** 64) + 0.5
    rows = (labelled.where(drawn < share[F.col("lang")]).groupBy("lang")
            .applyInPandas(centroids, "lang string, centre array<float>, usual double").toPandas()
            .sort_values(["lang", "usual"], kind="stable"))
    centres = np.stack(rows["centre"].to_list()) if len(rows) else np.zeros((0, FEATURES))
    return LanguageCentroids(idf, rows["lang"].to_list(), centres.astype(np.float32), rows["usual"].to_numpy())


def identified(docs: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Adds lang_pred, score (cosine, 0 to 1) and rejected to the columns of `docs`.

    A text that is NULL or has no letters is `und` with score 0, and rejected. Other rejected texts
    still name their nearest language. A model that has learned nothing calls every text `und` and rejects
    only those without letters. Input columns with these names are replaced. Only the text goes to Python.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.predict(batch.iloc[i:i + SLICE].tolist()) for i in range(0, len(batch), SLICE)]
            yield pd.DataFrame(dict(zip(("lang_pred", "score", "rejected"), map(np.concatenate, zip(*parts)))) if parts else
                               {"lang_pred": [], "score": [], "rejected": []})

    kept = [F.col(f"`{c}`") for c in without(docs, ("lang_pred", "score", "rejected"))]
    judged = F.pandas_udf(run, "lang_pred string, score double, rejected boolean").asNondeterministic()
    return docs.select(*kept, judged("text").alias("_judged")).select(*kept, "_judged.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicts every document after learning from three quarters of them, dealt by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, source_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit(spark, docs.where(~F.col("held_out")))
    return identified(docs.select("doc_id", "held_out", "text"), model).drop("text")
