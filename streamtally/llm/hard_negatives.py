"""Hard negatives: vectors of another label that are almost as near to an anchor as its own kind.

Anchors and candidates meet in blocks. A block holds the candidates' vectors by column, and
each anchor reads the columns in the order of its own largest components. What the columns
still unread can add at least and at most bounds every candidate's final score, so those
that can no longer fall into a wanted range of scores leave the scan early. The scores of
those left at the end are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import stored

# Candidates and anchors in a block, on average, and columns read between two looks at the bounds.
BLOCK_CANDIDATES, BLOCK_ANCHORS, COLUMNS_AT_ONCE = 4096, 1024, 16
# Components are whole multiples of a 256th.
SCALE = 256


def whole_vectors(df: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, v): one usable vector per key, in whole numbers and of one length."""
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("label"),
                      F.col(f"`{vector}`").cast("array<double>").alias("v"))
            .where("id is not null and label is not null and v is not null").where(usable)
            .select("id", "label", F.transform("v", lambda x: F.floor(x * SCALE).cast("long")).alias("v")))
    single = stored(rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v"))
    longest = single.agg(F.max(F.size("v"))).first()[0] or 0
    return single.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), longest - F.size("v"))))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


class Columns:
    """Candidate vectors by column, with the least and greatest value of each column."""

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray):
        # Floating-point sums are faster, and exact while no sum can pass 2**53.
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * vectors.shape[1]
        self.kind = np.float64 if largest < 2**53 else np.int64
        self.columns = np.ascontiguousarray(vectors.T.astype(self.kind))
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, fit: np.ndarray, windows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that can be of the ``most`` highest scores in one of the ``windows``: places and exact scores.

        ``fit`` is the bitmap of the candidates to look at, and ``windows`` has a row (lowest,
        highest score) for each.
        """
        anchor, alive, columns, places = anchor.astype(self.kind), fit, self.columns, None
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        # What the columns from each one on add at least and at most.
        low, high = (np.append(np.cumsum(part[::-1])[::-1], 0) for part in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(fit), dtype=self.kind)
        for start in range(0, len(order), COLUMNS_AT_ONCE):
            now = order[start:start + COLUMNS_AT_ONCE]
            scores += anchor[now] @ columns[now]
            rest = min(start + COLUMNS_AT_ONCE, len(order))
            alive = alive & (scores >= windows[:, 0].min() - high[rest]) & (scores <= windows[:, 1].max() - low[rest])
            # A window narrower than what is still open holds no candidate for sure, and so rules out no other.
            if high[rest] - low[rest] <= (windows[:, 1] - windows[:, 0]).min():
                keep = np.zeros(len(alive), dtype=bool)
                for bottom, top in windows:
                    sure = scores[alive & (scores >= bottom - low[rest]) & (scores <= top - high[rest])]
                    least = np.partition(sure, -most)[-most] + low[rest] if len(sure) >= most else bottom
                    keep |= (scores >= max(least, bottom) - high[rest]) & (scores <= top - low[rest])
                alive &= keep
            # Few candidates are cheaper to copy than to carry the others along.
            if 4 * np.count_nonzero(alive) < len(alive) and rest < len(order):
                left = np.flatnonzero(alive)
                places = left if places is None else places[left]
                columns, scores, alive = columns.take(left, axis=1), scores[left], alive[left]
        left = np.flatnonzero(alive)
        return left if places is None else places[left], scores[left].astype(np.int64)


def best_in_blocks(anchors: DataFrame, candidates: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor, window, id, score): each anchor's ``most`` best candidates in every window of scores.

    ``anchors`` has id, label, v and windows, an array of (lowest, highest score). Higher scores
    come first and ties go to the smaller id. Every anchor meets every candidate, in blocks.
    """
    blocks = max(1, -(-candidates.count() // BLOCK_CANDIDATES))
    groups = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # New names for the columns: both sides come from the same stored rows.
        return rows.toDF(*rows.columns).withColumns({own: F.pmod(F.xxhash64("id"), F.lit(parts)),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))})

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(left) and len(right):
            right = right.sort_by("id")
            ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
            queries, vectors = matrix(left["v"]), matrix(right["v"])
            if same_label:
                kinds = {label: np.flatnonzero(labels == label) for label in set(left["label"].to_pylist())}
            else:
                kinds = {None: np.arange(len(ids))}
            columns = {kind: Columns(vectors[own], queries) for kind, own in kinds.items() if len(own)}
            for i, (anchor, label, windows) in enumerate(zip(*(left[c].to_pylist() for c in ("id", "label", "windows")))):
                kind = label if same_label else None
                if kind not in columns:
                    continue
                own, ranges = kinds[kind], np.array([[w["lowest"], w["highest"]] for w in windows])
                fit = ids[own] != anchor if same_label else labels != label
                places, scores = columns[kind].scan(queries[i], fit, ranges, most)
                places = own[places]
                for number, (lowest, highest) in enumerate(ranges):
                    within = np.flatnonzero((scores >= lowest) & (scores <= highest))
                    # Places rise with the ids, so a stable sort leaves ties in their order.
                    top = within[np.argsort(-scores[within], kind="stable")[:most]]
                    found.append((np.full(len(top), anchor), np.full(len(top), number), ids[places[top]], scores[top]))
        parts = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(["anchor", "window", "id", "score"], parts)))

    met = (dealt(anchors, "group", groups, "block", blocks).groupBy("group", "block")
           .cogroup(dealt(candidates, "block", blocks, "group", groups).groupBy("group", "block"))
           .applyInArrow(meet, "anchor long, window long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return met.withColumn("place", place).where(F.col("place") <= most)


def mine_hard_negatives(df: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    product. For each, the negatives are the ``negatives`` best rows of other labels whose score
    lies between ``least_percent`` and ``most_percent`` of the positive's. Components are rounded
    down to multiples of a 256th and scores are exact in these units, as long as they fit 64 bits.
    Ties go to the smaller key. Rows with a null key or label, or a vector that is null or holds
    a null or non-finite component, take no part; of rows with one key, the smallest does. Shorter
    vectors are filled up with zeros. Other columns are ignored; an empty table gives an empty one.
    """
    marked = df.withColumn("_anchor", anchor).where("_anchor").select(F.col(f"`{key}`").alias("id")).distinct()
    rows = stored(whole_vectors(df, key, vector, label))
    anchors = stored(rows.join(marked, "id", "left_semi"))
    anything = F.array(F.struct(F.lit(-2**62).alias("lowest"), F.lit(2**62).alias("highest")))
    near = stored(best_in_blocks(anchors.withColumn("windows", anything), rows, True, positives))

    def below(number: str) -> str:
        """A hundredth of a whole number, rounded down."""
        return f"({number} - pmod({number}, 100L)) div 100"

    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        "place", F.expr(f"-({below(f'-score * {least_percent}')})").alias("lowest"),
        F.expr(below(f"score * {most_percent}")).alias("highest")))).alias("windows"))
    found = best_in_blocks(anchors.join(ranges, "id"), rows, False, negatives)
    return found.select("anchor", (F.col("window") + 1).alias("of"), "place", "id", "score").join(
        near.select("anchor", F.col("place").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor", "of"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
