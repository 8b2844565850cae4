"""Token ids in compressed files that answer questions without being unpacked.

Documents are encoded in ascending order of their id and cut into shards. A shard is
one Parquet file with one row: the ids as a wavelet matrix, and the documents' ids and
lengths. The matrix has one plane of bits per binary digit of the ids. The first holds
each id's highest bit; below a plane, the ids stand with the zeros of that plane first.
With counts of ones at every 512th bit, a shard tells the id at a place, how often an
id occurs before a place, and where it occurs for the k-th time, in one step per plane.

A null text counts as empty; it has the end id alone. Rows with the same document id
follow each other in order of their text; rows without an id come first.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from skymesh.llm.token_counts import byte_alphabet
from skymesh.llm.words import small_batches

SHARD_TOKENS = 1 << 22
RANK_BITS = 512
#: Text that is encoded at a time.
PIECE_BYTES = 32 << 20
#: The vocabulary never joins a letter and a mark after it; parted, they make far fewer different words.
LETTER_AND_MARK = {"pattern": r"([A-Za-z])([.,;:!?)])", "replacement": r"\1 \2"}
#: Letters that the vocabulary's rules only put into lower case; words of them go straight to its merges.
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
BYTE_CHARACTERS = {byte: character for character, byte in byte_alphabet().items()}

SHARD_SCHEMA = pa.schema([
    ("shard", pa.int64()),
    ("n_tokens", pa.int64()),
    ("planes", pa.list_(pa.binary())),
    ("ranks", pa.list_(pa.binary())),
    ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())),
])
SHARD_COLUMNS = "shard long, n_tokens long, planes array<binary>, ranks array<binary>, doc_ids array<long>, lengths array<long>"


class WaveletMatrix:
    """A sequence of ids as planes of bits."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, n_bits: int) -> WaveletMatrix:
        planes, ranks = [], []
        now = ids.astype(np.uint16 if n_bits <= 16 else np.uint32)
        for bit in range(n_bits - 1, -1, -1):
            ones = (now & now.dtype.type(1 << bit)).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            whole = np.zeros(-(-len(packed) // (RANK_BITS // 8)) * (RANK_BITS // 8), np.uint8)
            whole[: len(packed)] = np.bitwise_count(packed)
            blocks = whole.reshape(-1, RANK_BITS // 8).sum(1, dtype=np.int64)
            planes.append(packed.tobytes())
            ranks.append(np.append(0, np.cumsum(blocks)).astype("<u4").tobytes())
            now = np.concatenate([now[np.flatnonzero(~ones)], now[np.flatnonzero(ones)]])
        return cls(len(ids), planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones in a plane before ``end``."""
        block = end // RANK_BITS
        rest = np.unpackbits(self.planes[level][block * RANK_BITS // 8 : -(-end // 8)], bitorder="little")
        return int(self.ranks[level][block]) + int(rest[: end - block * RANK_BITS].sum())

    def _zeros(self, level: int) -> int:
        return self.n - int(self.ranks[level][-1])

    def access(self, place: int) -> int:
        """The id at a place."""
        found = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> (place % 8) & 1
            ones = self._ones(level, place)
            place = self._zeros(level) + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the last plane."""
        first = 0
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            a, b = self._ones(level, first), self._ones(level, end)
            first, end = (self._zeros(level) + a, self._zeros(level) + b) if bit else (first - a, end - b)
        return first, end

    def rank(self, token: int, end: int) -> int:
        """How often a token occurs before a place."""
        first, last = self._range(token, end)
        return last - first

    def select(self, token: int, k: int) -> int:
        """The place of a token's k-th occurrence, counted from 0."""
        first, last = self._range(token, self.n)
        if not 0 <= k < last - first:
            raise IndexError(f"token {token} occurs {last - first} times")
        place = first + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            wanted = place - self._zeros(level) if bit else place
            low, high = 0, self.n - 1
            while low < high:  # the first place with more than ``wanted`` such bits up to it
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > wanted else (middle + 1, high)
            place = low
        return place

    def ids(self) -> np.ndarray:
        """The whole sequence, from the last plane up."""
        now = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            zeros = self._zeros(level)
            above = np.empty_like(now)
            above[np.flatnonzero(~ones)] = now[:zeros]
            above[np.flatnonzero(ones)] = now[zeros:] | now.dtype.type(1 << (len(self.planes) - 1 - level))
            now = above
        return now


class Encoder:
    """Token ids of whole texts under a vocabulary that drops white space; words are encoded once."""

    def __init__(self, tokenizer_path: str, entries: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.n_bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.entries = entries
        self.known: dict[str, bytes] = {}

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each of some distinct words; only words not met before are encoded."""
        if len(self.known) > self.entries:
            self.known.clear()
        merge, others = self.tokenizer.model.tokenize, []
        for word in [w for w in words if w not in self.known]:
            if LATIN_WORD.fullmatch(word):
                letters = word.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
                self.known[word] = array("I", [t.id for t in merge(letters)]).tobytes()
            else:
                others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids end."""
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts.fill_null(""), **LETTER_AND_MARK))
        coded = words.flatten().dictionary_encode()
        found = self._word_ids(coded.dictionary.to_pylist())
        starts = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        ids_of = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<u4")))
        ids = ids_of.take(coded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_path: str) -> Encoder:
    """One encoder per Python process, so that later tasks find the words of earlier ones."""
    return Encoder(tokenizer_path)


def _shard(number: int, ids: list[np.ndarray], doc_ids: list[list], lengths: list[np.ndarray], n_bits: int) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.concatenate(ids), n_bits)
    row = {
        "shard": number, "n_tokens": matrix.n, "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
        "doc_ids": [i for part in doc_ids for i in part], "lengths": np.concatenate(lengths).tolist(),
    }
    return pa.RecordBatch.from_pylist([row], schema=SHARD_SCHEMA)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``PIECE_BYTES`` of text; a longer text is a piece of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode whole texts, close each document with ``end_id`` and write the shards to the new folder ``path``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_path)
        number = TaskContext.get().partitionId() << 32
        ids, doc_ids, lengths, size = [], [], [], 0
        for piece in _pieces(batches):
            found, ends = encoder.encode(piece.column("text"))
            ids.append(np.insert(found, ends, end_id))
            doc_ids.append(piece.column("doc_id").to_pylist())
            lengths.append(np.diff(ends, prepend=0) + 1)
            size += len(ids[-1])
            if size >= SHARD_TOKENS:
                yield _shard(number, ids, doc_ids, lengths, encoder.n_bits)
                ids, doc_ids, lengths, size, number = [], [], [], 0, number + 1
        if ids:
            yield _shard(number, ids, doc_ids, lengths, encoder.n_bits)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(build, SHARD_COLUMNS).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, from the files."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            ids = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"]).ids().astype("<u4")
            ends = np.cumsum(row["lengths"])
            offsets = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets, ends)]
            n = len(sums)
            yield pa.record_batch(
                [pa.array([row["shard"]] * n, pa.int64()), pa.array(row["doc_ids"], pa.int64()), pa.array(offsets, pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                ["shard", "doc_id", "offset", "n_tokens", "ids_crc32"],
            )

    rows = shards.select("shard", "n_tokens", "planes", "ranks", "doc_ids", "lengths")
    found = rows.mapInArrow(unpack, "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(starts, "shard").select("doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
