"""Words and word shingles of a text as 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A shingle is five
consecutive words; a text with fewer words has its whole word sequence as its one shingle, and
a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Distinct words remembered per Python worker; the memory of frequent words starts anew beyond it.
CACHED_WORDS = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class _WordHashes(dict):
    """64-bit hash of each word, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, in order."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(tokens: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words, by the run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    runs = hashes[:n].copy()
    for k in range(1, length):
        runs = mix(runs * _FACTOR + hashes[k:n + k])
    return runs


def shingles(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every shingle of a text in order, repeats included."""
    hashes = hash_words(words(text))
    return hash_runs(hashes, min(length, len(hashes))) if len(hashes) else hashes


def shingle_set(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingles of a text."""
    return np.unique(shingles(text, length))
