"""Words, hashes and shingle sets of a text, shared by the corpus operators.

Words are runs of characters other than ASCII white space, after lower-casing A-Z only; both
follow from `bytes.lower` and `bytes.split` on the UTF-8 form.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash

U64 = np.uint64
PUNCTUATION = string.punctuation.encode()


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; none for NULL."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def bare_words(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation, so that marks and quotes do not set copies apart."""
    return text.encode("utf-8", "replace").lower().translate(None, PUNCTUATION).split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser that spreads every input bit over the whole word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), dtype=U64, count=len(tokens))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of `width` words, in text order; order within a run counts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=U64)
    out = np.zeros(n, dtype=U64)
    for i in range(width):
        out = mix(out + hashes[i:i + n] + U64(i + 1))
    return out


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text with fewer words than `width` is one shingle."""
    hashes = word_hashes(words(text))
    if not len(hashes):
        return hashes
    return np.unique(ngram_hashes(hashes, min(width, len(hashes))))
