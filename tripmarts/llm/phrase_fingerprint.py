"""Fingerprints that compare documents as a compressor would.

A text is parsed into Lempel-Ziv phrases: each is the shortest piece that has not occurred as a
phrase yet. Texts with passages in common share phrases. The set of phrases is hashed into BINS bins
and the least hash of each bin is kept, so the share of equal bins estimates how much of two phrase
sets is common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmarts.llm.text import U64, mix

BINS = 64
DIGITS = 4
EMPTY = "-" * DIGITS


def phrases(text: str | None) -> set[bytes]:
    """Distinct phrases of a text in UTF-8; a rest that is a phrase already adds nothing."""
    data = (text or "").encode("utf-8", "replace")
    seen: set[bytes] = set()
    start = 0
    for end in range(1, len(data) + 1):
        piece = data[start:end]
        if piece not in seen:
            seen.add(piece)
            start = end
    return seen


def fingerprint(text: str | None) -> str:
    """Four hexadecimal digits for each bin, dashes for an empty one; NULL counts as empty."""
    found = phrases(text)
    hashes = mix(np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=U64, count=len(found)))
    least = np.full(BINS, ~U64(0))
    np.minimum.at(least, (hashes % U64(BINS)).astype(np.int64), hashes)
    # High bits of a least hash are mostly zero, so the digits come from the low ones past the bin.
    shown = (least >> U64(8)).astype(np.uint16).astype(">u2").tobytes().hex()
    return "".join(EMPTY if v == ~U64(0) else shown[i * DIGITS:(i + 1) * DIGITS] for i, v in enumerate(least))


def with_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replaces text columns by their fingerprints, named by `texts`; other columns stay."""
    kept = [f for f in df.schema if f.name not in texts]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[f.name for f in kept]].assign(**{new: batch[old].map(fingerprint) for old, new in texts.items()})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{new}` string" for new in texts.values()]
    return df.mapInPandas(run, ", ".join(fields))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common phrases, 0 to 1, of two fingerprints; two empty texts are alike."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        bins = [np.array(x.tolist(), dtype=f"S{BINS * DIGITS}").view(f"S{DIGITS}").reshape(-1, BINS) for x in (a, b)]
        used = (bins[0] != EMPTY.encode()) | (bins[1] != EMPTY.encode())
        same = ((bins[0] == bins[1]) & used).sum(1)
        return pd.Series(np.where(used.any(1), same / np.maximum(used.sum(1), 1), 1.0))

    return compared(left, right)
