"""Near-duplicate texts by SimHash fingerprints within a few differing bits.

A fingerprint has a bit set where more than half of the text's shingle hashes have
it. Fingerprints that differ in at most ``most_bits`` bits differ in at most as many
of their eight bytes, so the two share at least ``8 - most_bits`` bytes at the same
positions. An inverted index lists the fingerprints under sets of ``INDEXED_BYTES``
positional bytes; lists for single bytes would each hold a 256th of the corpus. The
lists that a pair shares are tallied: sharing fewer than the guaranteed number rules a
pair out, and the others are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components
from streamtally.llm.storage import stored

HASH_SEED = 42
# Shingle hashes whose bits are counted at once; bounds memory on very long texts.
HASHES_AT_ONCE = 1 << 16
# Positional bytes in one entry of the index. Smaller sets make longer lists, larger ones leave less to tally.
INDEXED_BYTES = 5


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned 64-bit number; zero without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(
            starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str, name: str, shingle_words: int) -> DataFrame:
    """Add column ``name``: the text's fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.array([text_fingerprint(t, shingle_words) for t in batch], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return df.withColumn(name, fingerprint(F.col(f"`{text}`")))


def sharing_pairs(fingerprints: DataFrame, least_shared: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints with ``least_shared`` or more equal bytes at the same positions.

    ``fingerprints`` has one row per distinct value in column ``fp``.
    """
    indexed = min(INDEXED_BYTES, least_shared)
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), indexed)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = fingerprints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                                   .alias("place", "bytes"))
    left, right = postings.withColumnRenamed("fp", "a"), postings.withColumnRenamed("fp", "b")
    lists = left.join(right, ["place", "bytes"]).where(F.col("a") < F.col("b")).groupBy("a", "b").count()
    # A pair with n equal bytes stands together in as many lists as there are sets of them.
    return lists.where(F.col("count") >= comb(least_shared, indexed)).select("a", "b")


def close_pairs(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints ``fp`` with at most ``most_bits`` differing bits."""
    return sharing_pairs(fingerprints, 8 - most_bits).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    most_bits: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``df``.

    ``component_id`` is the smallest key reachable over fingerprints that differ in at
    most ``most_bits`` bits, the row's own included. Texts without words (null and
    empty ones too) have fingerprint zero and are linked like any other. Rows with
    equal keys are all returned; an empty table gives an empty one; other columns
    are ignored.
    """
    narrow = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    marked = stored(with_fingerprint(narrow, "text", "fp", shingle_words).select("id", "fp"))
    classes = stored(marked.groupBy("fp").agg(F.min("id").alias("first")))
    pairs = close_pairs(classes.select("fp"), most_bits)
    linked = connected_components(
        pairs.join(classes.select(F.col("fp").alias("a"), F.col("first").alias("x")), "a")
        .join(classes.select(F.col("fp").alias("b"), F.col("first").alias("y")), "b"), "x", "y")
    named = classes.join(linked, classes["first"] == linked["node"], "left").select(
        "fp", F.coalesce("component", "first").alias("component_id"))
    return marked.join(named, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
