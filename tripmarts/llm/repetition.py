"""How much of a text repeats itself, in word runs of several lengths and in lines.

Rolling hashes give the hash of every run of any length from two prefix sums. A run that equals an
earlier one of its text marks the words inside it, and the characters of marked words are what repeats;
a word in several such runs counts once. Texts are worked on many at a time as one array of word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.storage import documents
from tripmarts.llm.strata import without
from tripmarts.llm.text import U64, mix, word_hashes

RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
"""For each length of run in words, the largest share of a text's characters that may lie in runs that equal an earlier one."""

LINE_LIMIT = 0.20
"""Largest share of a text's characters that may lie in lines equal to an earlier one."""

WINDOW = 8
"""Length of the runs whose words are counted as repeated."""

SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\v\f\r"

TOGETHER = 1 << 20
"""Bytes of text worked on at once; a longer text is on its own."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "dup_line_chars long, dup_run_chars array<long>, repetitive boolean")


class RollingHashes:
    """Hashes of all runs of a sequence of word hashes, for any length of run."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.sums = np.zeros(n + 1, dtype=U64)
        np.cumsum(codes * self._powers(_BASE, n), out=self.sums[1:])
        self.inverses = self._powers(_INVERSE, n)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        powers = np.full(n, base, dtype=U64)
        powers[:1] = 1
        return np.cumprod(powers, dtype=U64)

    def of(self, width: int) -> np.ndarray:
        return (self.sums[width:] - self.sums[:-width]) * self.inverses[:len(self.sums) - width]


def repeated_words(hashes: RollingHashes, owner: np.ndarray, width: int, first: bool = False) -> np.ndarray:
    """Marks the words inside runs of `width` words that equal an earlier run of their text.

    With `first`, the words of that earlier run are marked too.
    """
    marks = np.zeros(len(owner) + 1, dtype=np.int64)
    if len(owner) >= width:
        start = np.flatnonzero(owner[:len(owner) - width + 1] == owner[width - 1:])
        runs = mix(hashes.of(width)[start]) + mix(owner[start].astype(U64))
        order = np.argsort(runs)
        new = np.r_[True, runs[order[1:]] != runs[order[:-1]]][:len(order)]
        found = np.ones(len(order), dtype=bool)
        if len(order):
            begins = np.flatnonzero(new)
            alone = np.diff(np.r_[begins, len(order)]) == 1
            earliest = np.minimum.reduceat(order, begins)
            found[earliest[alone] if first else earliest] = False
        again = start[found]
        marks[again] += 1
        marks[again + width] -= 1
    return np.cumsum(marks[:-1]) > 0


def _lines(text: str) -> tuple[int, int]:
    """Number and characters of the lines with a word that are equal to an earlier line."""
    if "\n" not in text:
        return 0, 0
    seen, number, chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            number, chars = number + 1, chars + sum(map(len, line.translate(_SPACED).split(" ")))
        elif line.strip(BLANKS):
            seen.add(line)
    return number, chars


_SPACED = str.maketrans(BLANKS, " " * len(BLANKS))


def measured(texts: list[str | None]) -> pd.DataFrame:
    """One row of measures for each text; a NULL text is empty."""
    texts = [t or "" for t in texts]
    raw = [t.encode("utf-8", "replace") for t in texts]
    words = [r.split() for r in raw]
    owner = np.repeat(np.arange(len(texts)), list(map(len, words)))
    flat = [w for ws in words for w in ws]
    chars = np.fromiter(map(len, flat), dtype=np.int64, count=len(flat))
    wide = np.array([not t.isascii() for t in texts], dtype=bool)
    for i in np.flatnonzero(wide[owner]):
        chars[i] = len(flat[i].decode())

    def of_texts(mark: np.ndarray, amount: np.ndarray) -> np.ndarray:
        return np.bincount(owner[mark], weights=amount[mark], minlength=len(texts)).astype(np.int64)

    every, one = np.ones(len(flat), dtype=bool), np.ones(len(flat), dtype=np.int64)
    hashes = RollingHashes(word_hashes(flat))
    total = of_texts(every, chars)
    lines = np.array([_lines(t) for t in texts], dtype=np.int64).reshape(-1, 2)
    runs = np.stack([of_texts(repeated_words(hashes, owner, width), chars) for width in RUN_LIMITS], axis=1)
    limits = np.array(list(RUN_LIMITS.values()))
    return pd.DataFrame({
        "n_words": of_texts(every, one), "word_chars": total,
        "n_symbols": [len(r) - len(r.translate(None, SYMBOLS)) for r in raw],
        "n_dup_lines": lines[:, 0], "n_repeat_words": of_texts(repeated_words(hashes, owner, WINDOW, first=True), one),
        "dup_line_chars": lines[:, 1], "dup_run_chars": list(runs),
        "repetitive": (runs > limits * total[:, None]).any(1) | (lines[:, 1] > LINE_LIMIT * total)})


def _together(texts: pd.Series) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        parts = [measured(group) for group in _together(texts)]
        yield pd.concat(parts, ignore_index=True) if parts else measured([])


def with_repetition(docs: DataFrame) -> DataFrame:
    """Adds the measures of `text` to the columns of `docs`; input columns with their names are replaced.

    n_words and word_chars count the words and their characters, n_symbols the characters of SYMBOLS,
    n_dup_lines the lines with a word that equal an earlier line and dup_line_chars their characters,
    n_repeat_words the words in runs of WINDOW words found twice or more, and dup_run_chars the characters
    in runs that equal an earlier one, for each length of RUN_LIMITS. `repetitive` tells whether any share is above its
    limit. NULL and empty texts and texts without words have no repetition. Repeated rows are
    measured alike; only the text goes to Python.
    """
    names = tuple(field.split()[0] for field in MEASURES.split(", "))
    kept = [F.col(f"`{c}`") for c in without(docs, names)]
    measures = F.pandas_udf(_measures, MEASURES)
    return docs.select(*kept, measures("text").alias("_measures")).select(*kept, "_measures.*")


LEAST_WORDS = 20
"""Words that a text must have to be judged worth keeping."""

REPEATED_PERCENT = 30
"""Most of its words, in percent, that may lie in repeated runs of WINDOW words."""


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures every document; one that is too short or repeats itself is not kept."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return with_repetition(documents(spark, source_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~F.col("repetitive")).alias("kept"), "dup_line_chars", "dup_run_chars")
