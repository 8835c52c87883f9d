"""Byte-level BPE: texts to token ids and back.

Texts are cut into words by the vocabulary's split pattern inside the JVM. Within
each Arrow batch the distinct words are encoded once: their bytes start as single
tokens, and ranked merges are folded over all of them together, lowest rank first
and leftmost among equals, until no neighbouring pair is in the vocabulary.
Decoding is a column expression that looks up each id's bytes in a literal array
and concatenates them.

A vocabulary is a rank file: one line per token, its bytes in base64 and its rank,
which is also its id.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

# Unicode white space, spelled out because Java's \s is ASCII only.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# The usual split pattern. No two of its first three alternatives can start at the
# same character, so the commonest stands first; "++" keeps no way back.
SPLIT_PATTERN = (
    r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]++|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Text bytes whose words are encoded together; bounds a Python worker's memory.
CHUNK_BYTES = 2 << 20
# Words longer than this are merged one by one with a heap instead of in the batch.
LONG_WORD = 512
NO_PAIR = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes to rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Rank lookup for pairs of neighbouring tokens, as arrays that ship cheaply to tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k] for k in sorted(pairs)], dtype=np.int32)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; ``NO_PAIR`` where the vocabulary lacks it."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)

    def encode_long(self, data: np.ndarray) -> np.ndarray:
        """Ids of one long word: a heap of pairs over a linked list of tokens."""
        ids = self.byte_ids[data].astype(np.int64)
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        first = self.rank(ids[:-1], ids[1:])
        heap = [(int(r), i, int(ids[i]), int(ids[i + 1])) for i, r in enumerate(first) if r != NO_PAIR]
        heapq.heapify(heap)
        ids = ids.tolist()
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] is not None else size
            if j >= size or ids[i] != left or ids[j] != right:
                continue
            ids[i], ids[j] = rank, None
            after[i] = after[j]
            if after[j] < size:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size:
                    r = int(self.rank(np.array([ids[a]]), np.array([ids[b]]))[0])
                    if r != NO_PAIR:
                        heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i is not None], dtype=np.int32)

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, given their joined bytes and lengths: joined ids and their counts."""
        done_word, done_ids = [], []
        starts = np.concatenate(([0], np.cumsum(lengths)))
        for word in np.flatnonzero(lengths > LONG_WORD):
            ids = self.encode_long(data[starts[word]:starts[word + 1]])
            done_word.append(np.full(len(ids), word))
            done_ids.append(ids)
        word = np.repeat(np.arange(len(lengths)), lengths)
        short = lengths[word] <= LONG_WORD
        word, ids = word[short], self.byte_ids[data[short]]
        rank = np.full(len(ids), NO_PAIR, dtype=np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.rank(ids[inner], ids[inner + 1])
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            size = np.diff(np.append(first, len(ids)))
            lowest = np.minimum.reduceat(rank, first)
            lowest_here = np.repeat(lowest, size)
            finished = lowest_here == NO_PAIR
            if finished.any():
                done_word.append(word[finished])
                done_ids.append(ids[finished])
                word, ids, rank, lowest_here = (a[~finished] for a in (word, ids, rank, lowest_here))
                if not len(ids):
                    break
            at = np.flatnonzero(rank == lowest_here)
            at = at[np.concatenate(([True], word[at[1:]] != word[at[:-1]]))]
            ids[at] = rank[at]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            word, ids, rank = word[keep], ids[keep], rank[keep]
            rank[at] = NO_PAIR
            right = at[at + 1 < len(ids)]
            right = right[word[right] == word[right + 1]]
            left = at[at > 0] - 1
            left = left[word[left] == word[left + 1]]
            rank[right] = self.rank(ids[right], ids[right + 1])
            rank[left] = self.rank(ids[left], ids[left + 1])
        if not done_word:
            return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
        word, ids = np.concatenate(done_word), np.concatenate(done_ids)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


def ragged_take(values: np.ndarray, counts: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Join the runs ``picks`` of ``values``, whose runs have ``counts`` elements each."""
    starts = np.cumsum(counts) - counts
    size = counts[picks]
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[picks] - ends + size, size)]


def encode_words(merges: Merges, words: pa.ListArray) -> pa.ListArray:
    """Token ids of each row's words; every distinct word is merged once."""
    flat = words.flatten()
    offsets = words.offsets.to_numpy()
    offsets = offsets - offsets[0]
    coded = pc.dictionary_encode(flat)
    distinct = coded.dictionary.cast(pa.binary())
    lengths = pc.binary_length(distinct).to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(distinct.to_pylist()), dtype=np.uint8)
    ids, counts = merges.encode(data, lengths)
    picks = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(counts[picks])))
    return pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)),
                                    pa.array(ragged_take(ids, counts, picks)))


def chunks(words: pa.ListArray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose words have about ``most_bytes`` bytes; a longer row stands alone."""
    offsets = words.offsets.to_numpy()
    size = pc.binary_length(words.flatten()).to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))[offsets - offsets[0]]
    start = 0
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1)
        yield start, stop
        start = stop


def encode(df: DataFrame, merges: Merges, text: str = "text", ids: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace column ``text`` by ``ids``, the text's token ids as an array of int.

    Each match of ``pattern`` is encoded by itself and special tokens are plain
    text. Null and empty texts get an empty array; all other columns are kept, but for
    one that bears the new name, and repeated rows stay repeated.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(pattern), F.lit(0))
    # Positional names, so that any column may be called like the new one.
    names = [c for c in df.columns if c not in (text, ids)]
    narrow = df.select(words.alias("w"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    schema = StructType([StructField("w", ArrayType(IntegerType())), *narrow.schema.fields[1:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(0), CHUNK_BYTES):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([encode_words(merges, part.column(0)), *part.columns[1:]],
                                                 names=batch.schema.names)

    coded = narrow.mapInArrow(run, schema)
    return coded.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], F.col("w").alias(ids))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for."""
    by_rank = {rank: token.hex() for token, rank in ranks.items()}
    pieces = F.split(F.lit(",".join(by_rank.get(i, "") for i in range(max(by_rank) + 1))), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""))
