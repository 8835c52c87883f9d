"""Packing documents into fixed-length training sequences along a space-filling curve.

Each document's hashed token vector is projected to three dimensions, and its place
on a Hilbert curve through that cube is its sort key, so documents with similar
words become neighbours. Spark range-partitions and sorts by that key; each task
then lays its documents end to end and cuts every ``length`` tokens. What is left at
a task's end is cut at powers of two, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import stored

SPLIT_PATTERN = r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DIMENSIONS = 3
BITS = 16
# Mean projections of documents lie well within this distance of zero.
REACH = 2.0
PROJECTION_SEED = 17
# Token bytes laid out at once in a packing task.
CHUNK_BYTES = 4 << 20


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points, one row each, by Skilling's transform."""
    x = points.astype(np.int64).T.copy()
    size = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(size):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, size):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def tokenized(df: DataFrame, ranks: dict[bytes, int], key: str, text: str, end_id: int) -> DataFrame:
    """(id, tokens, curve): each text's ids and the end id as little-endian 32-bit numbers, and its curve key."""
    vocabulary = max(*ranks.values(), end_id) + 1
    narrow = df.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.col(f"`{key}`").alias("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        projection = np.random.default_rng(PROJECTION_SEED).standard_normal((vocabulary, DIMENSIONS), np.float32)
        for batch in batches:
            tokens, points = [], []
            for value in batch.column(0):
                ids = np.array([*encoding.encode_ordinary(value.as_py()), end_id], dtype="<u4")
                points.append(projection[ids].mean(axis=0))
                tokens.append(ids.astype("<u2" if vocabulary <= 1 << 16 else "<u4").tobytes())
            cells = (np.clip(np.array(points) / REACH + 1, 0, 1.9999) * (1 << BITS - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(tokens, pa.binary()), pa.array(hilbert_keys(cells, BITS))],
                names=["id", "tokens", "curve"])

    id_type = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {id_type}, tokens binary, curve bigint")


def sequence_starts(total: int, length: int, last: bool) -> list[int]:
    """Where sequences begin in a run of tokens; a remainder is cut at powers of two if ``last``."""
    starts = list(range(0, total - total % length, length))
    at = len(starts) * length
    while last and at < total:
        starts.append(at)
        at += 1 << (total - at).bit_length() - 1
    return starts


def pack(df: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
         length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all documents in sequences of at most ``length`` tokens.

    Every document is its text's token ids followed by ``end_id``; a null or empty
    text is that id alone. One row per piece: the key, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` (rising along the curve) and ``offset`` in the sequence. Rows with
    equal keys are packed each for itself; other columns are ignored; an empty table
    gives an empty one.
    """
    kind = np.dtype("<u2" if max(*ranks.values(), end_id) < 1 << 16 else "<u4")
    coded = stored(tokenized(df, ranks, key, text, end_id))
    ordered = coded.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id").select("id", "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        waiting: list[tuple[object, int, int, np.ndarray]] = []  # id, start, doc_tokens, tokens
        held = done = 0

        def laid_out(last: bool) -> pa.RecordBatch:
            nonlocal waiting, held, done
            sizes = np.array([len(w[3]) for w in waiting], dtype=np.int64)
            begins = np.cumsum(sizes) - sizes
            flat = np.concatenate([w[3] for w in waiting]).astype("<u4")
            starts = np.array(sequence_starts(held, length, last), dtype=np.int64)
            end = held if last else held - held % length
            edges = np.union1d(begins[begins < end], starts)
            stops = np.append(edges[1:], end)
            doc = np.searchsorted(begins, edges, side="right") - 1
            sequence = np.searchsorted(starts, edges, side="right") - 1
            columns = [
                pa.array([waiting[d][0] for d in doc], type=id_type),
                pa.array(edges - begins[doc] + np.array([waiting[d][1] for d in doc], dtype=np.int64)),
                pa.array(stops - edges),
                pa.array([flat[a:b].tobytes() for a, b in zip(edges, stops)], pa.binary()),
                pa.array([waiting[d][2] for d in doc], pa.int64()),
                pa.array(task + done + sequence),
                pa.array(edges - starts[sequence]),
            ]
            done += len(starts)
            rest = [(i, s + max(0, end - b), n, t[max(0, end - b):])
                    for (i, s, n, t), b in zip(waiting, begins.tolist()) if b + len(t) > end]
            waiting, held = rest, held - end
            return pa.RecordBatch.from_arrays(columns, names=names)

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for id_, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.frombuffer(value.as_buffer(), dtype=kind)
                waiting.append((id_, 0, len(tokens), tokens))
                held += len(tokens)
                if held * 4 >= CHUNK_BYTES:
                    yield laid_out(last=False)
        if held:
            yield laid_out(last=True)

    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    id_name = ordered.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"id {id_name}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint").withColumnRenamed("id", key)
