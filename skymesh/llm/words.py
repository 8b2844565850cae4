"""Words of a text and their 64-bit hashes, as the corpus operators see them.

A word is a run of characters other than the space and the control characters
tab to carriage return. Hashes depend on the word alone, so they agree between
tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Entries a per-task word cache may hold before it starts afresh.
CACHE_ENTRIES = 400_000

#: Java and Python pattern of one word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class WordCache(dict):
    """Remembers ``make(word)``; forgets everything once it has grown too large."""

    def __init__(self, make: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.make = make
        self.entries = entries

    def __missing__(self, word):
        if len(self) >= self.entries:
            self.clear()
        value = self[word] = self.make(word)
        return value


def word_hashes() -> WordCache:
    """A cache from a word's UTF-8 bytes to its hash."""
    return WordCache(xxhash.xxh3_64_intdigest)


def hash_words(cache: WordCache, words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one, so that all bits depend on all bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words (none if the text is shorter)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(out)


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Mask of the words lying in a window of ``size`` words that begins at one of ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n_words), -1)
    return np.cumsum(steps[:-1]) > 0


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller pieces, so that working arrays stay small whatever the texts' length."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
