"""Exact token counts at every prefix of a text, by dynamic programming.

The byte-pair encoding of a prefix ends in some token; what stands before that
token is the encoding of a shorter prefix. So one pass over the bytes of a word
finds, for each prefix, its last token and its number of tokens: the last token
is the one that may stand after the last token of the prefix before it. A text
gets one signed step per character, and running sums of the steps are the token
counts of its prefixes. They tell how many tokens a truncated text has, or how
much of it fits a budget, without encoding anything again.

Made for byte-level vocabularies in the ``tokenizers`` JSON format whose words
are split by the pattern ``SPLIT``. A special token's string inside a text is
one token, as the library has it by default.

Null and empty texts have no tokens. Texts may have any length.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymesh.llm.words import WordCache

#: How byte-level vocabularies of this kind split a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode white space. Words never reach from other characters into white space.
SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CHUNK_SPACE = re.compile(f"[{SPACE}]*")
#: Smaller chunks, for texts without the four characters that only Python counts as white
#: space: a run of Latin letters and what follows it are never in one word.
PLAIN_CHUNK = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ɏ]+(?![^\W\d_])|\s*\S+|\s+")
SEPARATORS = re.compile("[\x1c-\x1f]")
ENDINGS = ("'re", "'ve", "'ll")
#: Longer chunks are rare; they are worked out each time instead of being kept.
KEEP_CHARS = 48


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Token counts of all prefixes of a text under one vocabulary."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.tokens = {bytes([b]) for b in range(256)} | self.halves.keys()
        self.longest = max(map(len, self.tokens))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.edges = {side: WordCache(partial(self._edge, side)) for side in (0, 1)}
        self.neighbours = WordCache(self._may_follow, 600_000)
        self.words = WordCache(self._short_counts, 400_000)
        self.chunks = WordCache(self._chunk_steps, 600_000)

    def _edge(self, side: int, token: bytes) -> list[tuple[bytes, float]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank of the merge that ends it."""
        parts, until = [], math.inf
        while token in self.halves:
            parts.append((token, until))
            until = self.ranks[self.halves[token]]
            token = self.halves[token][side]
        return [(token, until), *reversed(parts)]

    def _may_follow(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded.

        They do unless parts that meet at the seam at some time merge before
        either part is merged into its own token.
        """
        left, right = iter(self.edges[1][pair[0]]), iter(self.edges[0][pair[1]])
        (a, a_until), (b, b_until) = next(left), next(right)
        while True:
            rank = self.ranks.get((a, b), math.inf)
            if rank < a_until and rank <= b_until and rank < math.inf:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                a, a_until = next(left)
            else:
                b, b_until = next(right)

    def word_counts(self, word: bytes) -> list[int]:
        """Number of tokens of each prefix of a word, from the empty one on."""
        tokens, neighbours, longest = self.tokens, self.neighbours, self.longest
        last, counts = [b""], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                token = word[start:end]
                if token in tokens and (not start or neighbours[last[start], token]):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def _by_character(self, word: str) -> list[int]:
        counts = self.word_counts(word.encode())
        if len(counts) == len(word) + 1:
            return counts[1:]
        return [counts[i] for i in accumulate(len(c.encode()) for c in word)]

    def _short_counts(self, word: str) -> bytes:
        """Counts by character, one byte each: a short word has few tokens."""
        counts = self._by_character(word)
        if word in ENDINGS:
            counts[1] = 2  # cut short, it is no ending any more: the quote and the letter stand alone
        return bytes(counts)

    def _chunk_steps(self, chunk: str) -> bytes:
        """Steps of some white space and the characters after it."""
        n_space = CHUNK_SPACE.match(chunk).end()
        counts_of = self.words.__getitem__ if len(chunk) <= KEEP_CHARS else self._by_character
        counts = [*counts_of(chunk[:n_space])]
        done, at = 0, 0
        for word in SPLIT.findall(chunk):
            own = counts_of(word) if len(word) > 3 else self.words[word]
            skip = max(0, n_space - at)  # a prefix that ends in white space has all of it in one word
            counts += [done + c for c in own[skip:]] if done else own[skip:]
            done += own[-1]
            at += len(word)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _plain_steps(self, text: str) -> bytes:
        chunks = (CHUNK if SEPARATORS.search(text) else PLAIN_CHUNK).findall(text)
        if max(map(len, chunks), default=0) <= KEEP_CHARS:
            return b"".join(map(self.chunks.__getitem__, chunks))
        return b"".join([self.chunks[c] if len(c) <= KEEP_CHARS else self._chunk_steps(c) for c in chunks])

    def steps(self, text: str) -> np.ndarray:
        """For each character, by how much the token count changes when the prefix grows by it."""
        if not any(s in text for s in self.special):
            return np.frombuffer(self._plain_steps(text), "<i2")
        parts = self.special_split.split(text)
        out = []
        for before, special in zip(parts[::2], parts[1::2]):
            whole = np.frombuffer(self._plain_steps(before), "<i2").sum()
            cut = np.frombuffer(self._plain_steps(before + special[:-1]), "<i2")
            out += [cut, np.array([whole + 1 - cut.sum()], "<i2")]
        return np.concatenate([*out, np.frombuffer(self._plain_steps(parts[-1]), "<i2")])


@lru_cache(maxsize=1)
def counter_of(tokenizer_path: str) -> PrefixCounter:
    """One counter per Python process, so that later tasks find the words of earlier ones."""
    return PrefixCounter(tokenizer_path)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, budget: int, text: str = "text", profile: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``n_chars_within``, the length of the longest prefix of at most ``budget`` tokens.

    With ``profile``, also add ``token_steps``: two bytes per character, which
    ``tokens_of_prefix`` and ``prefix_within`` read. Existing columns of these
    names are replaced.
    """
    fields = "n_tokens long, n_chars_within long" + ", token_steps binary" * profile

    @F.pandas_udf(fields)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = counter_of(tokenizer_path)
        for texts in batches:
            rows = []
            for t in texts:
                steps = counter.steps(t or "")
                counts = np.cumsum(steps, dtype=np.int64)
                total = int(counts[-1]) if len(counts) else 0
                rows.append((total, _within(counts, budget), *([steps.tobytes()] * profile)))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_chars_within", "token_steps"][: 2 + profile])

    names = ["n_tokens", "n_chars_within"] + ["token_steps"] * profile
    counted = docs.withColumn("_tokens", count(F.col(text)))
    return counted.withColumns({n: F.col(f"_tokens.{n}") for n in names}).drop("_tokens")


def _within(counts: np.ndarray, budget: int) -> int:
    if not len(counts) or counts[-1] <= budget:
        return len(counts)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def tokens_of_prefix(token_steps: Column, n_chars: Column) -> Column:
    """Number of tokens of the first ``n_chars`` characters, from a stored profile."""

    @F.pandas_udf("long")
    def count(steps: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, "<i2", min(int(n), len(s) // 2)).sum()) for s, n in zip(steps, chars)])

    return count(token_steps, n_chars)


def prefix_within(token_steps: Column, budget: Column) -> Column:
    """Number of characters of the longest prefix of at most ``budget`` tokens, from a stored profile."""

    @F.pandas_udf("long")
    def chars(steps: pd.Series, most: pd.Series) -> pd.Series:
        return pd.Series([_within(np.cumsum(np.frombuffer(s, "<i2"), dtype=np.int64), b) for s, b in zip(steps, most)])

    return chars(token_steps, budget)
