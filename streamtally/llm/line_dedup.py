"""Lines that repeat an earlier line of the corpus, up to a few edits.

Two lines within ``edits`` edits of each other share a piece: if one is cut into
``edits + 1`` segments, at least one segment stands unchanged in the other, moved by a
few characters at most. Every distinct line is therefore indexed by its segments and
looks up the substrings that could match a segment of a line of its own length or
slightly less. Lines that meet must also agree in nearly all of 64 counts of character
pairs, which keeps the many variants of one line from all being compared in full; the
rest are compared by a banded bit-parallel edit distance.
A line is dropped where an equal line, or one within the edits, stands earlier in
the corpus (by key, then line number).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import small_side, stored

EDITS = 2
# Shorter lines only match equal ones: a few edits would change their meaning.
LEAST_CHARS = 30
# Lines whose pieces a task remembers to have sent; more begin a new memory.
REMEMBERED = 200_000
# Characters compared at once.
CELLS = 1 << 21
# Lines whose character pairs are counted at once.
LINES = 256


def segments(size: int, edits: int) -> list[tuple[int, int]]:
    """(start, length) of the nearly equal segments of a line of ``size`` characters."""
    short, longer = size // (edits + 1), size % (edits + 1)
    lengths = [short] * (edits + 1 - longer) + [short + 1] * longer
    return [(sum(lengths[:i]), n) for i, n in enumerate(lengths)]


def lookups(size: int, edits: int) -> list[tuple[int, int, int]]:
    """(seed, start, length) of the substrings to look up; the seed names line length and segment.

    A segment can only be matched after at most as many edits as there are segments
    before it, and be followed by at most as many as there are after it.
    """
    found = []
    for other in range(size - edits, size + 1):
        for i, (start, length) in enumerate(segments(other, edits)):
            after, shift = edits - i, size - other
            first = max(0, start - i, start + shift - after)
            last = min(size - length, start + i, start + shift + after)
            found.extend((other * (edits + 1) + i, at, length) for at in range(first, last + 1))
    return found


def pair_parities(lines: list[str]) -> np.ndarray:
    """For each line, 64 bits that tell whether the character pairs that fall to each are odd in number.

    Pairs with the newline before and after the line count too. An edit removes and
    adds at most four pairs in all, so it changes at most four bits.
    """
    found = [np.empty(0, dtype="<u8")]
    for at in range(0, len(lines), LINES):
        part = lines[at:at + LINES]
        codes = np.frombuffer("\n".join(["", *part, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        bits = (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(26)
        owner = np.repeat(np.arange(len(part)) * 64, [len(x) + 1 for x in part])
        odd = np.bincount(owner + bits, minlength=64 * len(part)).astype(np.uint8) & 1
        found.append(np.packbits(odd, bitorder="little").view("<u8"))
    return np.concatenate(found)


def band_distance(left: list[str], right: list[str], edits: int) -> np.ndarray:
    """Edit distance of each pair, exact up to ``edits`` and larger than that otherwise.

    A band of 2 * edits + 1 rows runs along the diagonal; each pair keeps the band's
    vertical steps up and down as bits, and all pairs advance one column at a time.
    Every line must have more characters than ``edits``.
    """
    width, full = 2 * edits + 1, (1 << 2 * edits + 1) - 1
    m = np.array([len(x) for x in left])
    n = np.array([len(x) for x in right])
    rows, columns = int(m.max()), int(n.max())
    a = np.full((len(left), max(rows, columns) + 2 * edits + 1), -1, dtype=np.int32)
    b = np.full((len(left), columns), -2, dtype=np.int32)
    for i, (x, y) in enumerate(zip(left, right)):
        a[i, edits:edits + len(x)] = np.frombuffer(x.encode("utf-32-le", "surrogatepass"), dtype="<i4")
        b[i, :len(y)] = np.frombuffer(y.encode("utf-32-le", "surrogatepass"), dtype="<i4")
    equal = np.zeros(b.shape, dtype=np.int16)
    for k in range(width):
        equal |= (a[:, k:k + columns] == b).astype(np.int16) << k
    equal = np.ascontiguousarray(equal.T)
    up = np.full(len(left), full >> edits << edits, dtype=np.int16)
    down = np.zeros(len(left), dtype=np.int16)
    distance = np.full(len(left), edits)
    for j in range(columns):
        match = equal[j]
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        right_up = (down | ~(diagonal | up)) & full
        right_down = diagonal & up
        inside = j + 1 + edits <= m
        row = np.clip(m - j - 1 + edits, 0, width - 1)
        step = np.where(inside, 1 - (diagonal >> width - 1 & 1), (right_up >> row & 1) - (right_down >> row & 1))
        distance += np.where(j < n, step, 0)
        moved = diagonal >> 1
        up = (right_down | ~(moved | right_up)) & full
        down = moved & right_up
    return np.where(np.abs(m - n) > edits, edits + 1, distance)


def pieces(df: DataFrame, edits: int, least_chars: int, to_find: bool) -> DataFrame:
    """(piece, line, parity): hashes of each line's substrings to look up, or of its own segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, plans = xxhash.xxh64_intdigest, {}
        sent: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                piece, line, fresh, copies = [], [], [], []
                for value in batch.column(0)[start:start + 500]:
                    for text in value.as_py().split("\n"):
                        size = len(text)
                        if size < least_chars or (name := digest(text, 42)) in sent:
                            continue
                        sent.add(name)
                        if size not in plans:
                            plans[size] = lookups(size, edits) if to_find else [
                                (size * (edits + 1) + i, at, n) for i, (at, n) in enumerate(segments(size, edits))]
                        plan = plans[size]
                        piece.extend([digest(text[at:at + n], seed) for seed, at, n in plan])
                        line.append(name)
                        fresh.append(text)
                        copies.append(len(plan))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(piece, np.uint64).view(np.int64)),
                     pa.array(np.repeat(np.array(line, np.uint64), np.array(copies, int)).view(np.int64)),
                     pa.array(np.repeat(pair_parities(fresh), np.array(copies, int)).view(np.int64))],
                    names=["piece", "line", "parity"])
                if len(sent) > REMEMBERED:
                    sent.clear()

    return df.select("text").mapInArrow(run, "piece bigint, line bigint, parity bigint")


def close_lines(rows: DataFrame, lines: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """(line, other): hashes of different lines within ``edits`` edits, in both orders."""
    index = pieces(rows, edits, least_chars, to_find=False).toDF("piece", "a", "p")
    probe = pieces(rows, edits, least_chars, to_find=True).toDF("piece", "b", "q")
    alike = F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= 4 * edits
    met = stored(index.join(probe, "piece").where("a <> b").where(alike)
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    needed = small_side(met.select(F.explode(F.array("a", "b")).alias("line")).distinct(), 1_000_000)
    texts = stored(lines.join(needed, "line").groupBy("line").agg(F.first("text").alias("text")))

    @F.pandas_udf("int")
    def distance(left: pd.Series, right: pd.Series) -> pd.Series:
        sizes = np.maximum(left.str.len(), right.str.len()).to_numpy(int)
        order, out, at = np.argsort(sizes, kind="stable"), np.empty(len(left), dtype=int), 0
        while at < len(order):
            stop = at + 1
            while stop < len(order) and (stop - at + 1) * sizes[order[stop]] <= CELLS:
                stop += 1
            part = order[at:stop]
            out[part] = band_distance(left.iloc[part].tolist(), right.iloc[part].tolist(), edits)
            at = stop
        return pd.Series(out)

    both = met.join(texts.select(F.col("line").alias("a"), F.col("text").alias("x")), "a").join(
        texts.select(F.col("line").alias("b"), F.col("text").alias("y")), "b")
    near = stored(both.where(distance("x", "y") <= edits).select("a", "b"))
    return near.select(F.col("a").alias("line"), F.col("b").alias("other")).union(near.select("b", "a"))


def row_name(key: str, text: str) -> Column:
    """Names a row by its key and a hash of its text, since keys may be null or repeated."""
    return F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("text"))


def repeats_by_row(df: DataFrame, key: str, text: str, edits: int, least_chars: int) -> DataFrame:
    """(id, repeats, n_links) for every row that has a repeated line, named by ``row_name``."""
    rows = df.select(row_name(key, text).alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    lines = (rows.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
             .where(F.col("text").rlike(r"\S")).withColumn("line", F.xxhash64("text")))
    place = F.struct("id", "line_no")
    firsts = stored(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    links = close_lines(rows, lines, edits, least_chars)
    near = links.join(firsts.select(F.col("line").alias("other"), F.col("first").alias("theirs")), "other").groupBy(
        "line").agg(F.min("theirs").alias("theirs"), F.count("*").alias("links"))
    known = stored(firsts.join(near, "line", "left").where("n > 1 or links is not null").select(
        "line", F.least("first", "theirs").alias("like"), F.coalesce("links", F.lit(0)).alias("links")))
    repeat = F.when(place != F.col("like"), F.struct(
        "line_no", F.col("like")["id"]["key"].alias("like_key"), F.col("like")["line_no"].alias("like_line")))
    return lines.select("id", "line_no", "line").join(known, "line").groupBy("id").agg(
        F.array_sort(F.collect_set(repeat)).alias("repeats"), F.sum("links").alias("n_links"))


def repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS,
                   least_chars: int = LEAST_CHARS) -> DataFrame:
    """(key, repeats, n_links) for every text that has a repeated line.

    ``repeats`` lists the lines to drop in order: ``line_no`` from 0, and ``like_key`` and
    ``like_line``, the earliest place of an equal or close line. ``n_links`` counts the
    other lines within ``edits`` edits of the row's lines. Lines end at a newline; those
    under ``least_chars`` characters repeat equal lines only. Blank lines, which part
    paragraphs, and null and empty texts have no repeats. Different texts under one key, or
    without a key, are told apart; rows equal in key and text are one. An empty table
    gives an empty one; other columns are ignored.
    """
    found = repeats_by_row(df, key, text, edits, least_chars)
    return found.select(F.col("id.key").alias(key), "repeats", "n_links")


def rows_with_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS,
                      least_chars: int = LEAST_CHARS) -> DataFrame:
    """(row, repeats, n_links): every row of ``df`` as a struct, beside what ``repeated_lines`` finds in it (or null)."""
    def name(struct: Column) -> Column:
        return F.to_json(struct, {"ignoreNullFields": "false"}).alias("id")

    found = repeats_by_row(df, key, text, edits, least_chars).select(name(F.col("id")), "repeats", "n_links")
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), name(row_name(key, text)))
    return rows.join(found, "id", "left").drop("id")


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS,
                        least_chars: int = LEAST_CHARS) -> DataFrame:
    """``df`` with the lines that ``repeated_lines`` lists taken out of its texts; all rows and columns stay."""
    whole, gone = F.col("row")[text], F.transform("repeats", lambda r: r["line_no"])

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    kept = F.transform(F.array(F.split(whole, "\n")), without)[0]
    cleaned = F.when(F.coalesce(F.size("repeats"), F.lit(0)) == 0, whole).otherwise(kept)
    return rows_with_repeats(df, key, text, edits, least_chars).select(
        *[(cleaned if c == text else F.col("row")[c]).alias(c) for c in df.columns])
