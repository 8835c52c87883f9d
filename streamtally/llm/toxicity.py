"""Toxic passages as maximum-scoring segments of token log-odds.

Words and word beginnings get a log-odds weight from labelled texts, smoothed by a
Dirichlet prior in proportion to their overall frequency; beginnings catch inflected
forms. All other words cost a little, so that a passage must gain more than it
covers. A linear-time scan finds every disjoint segment of maximal score. Their
scores are calibrated by the exponential tail that extreme-value theory gives for
harmless texts, and what exceeds it becomes a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import small_side, stored

# Lengths of word beginnings used as features beside the whole word.
STEMS = range(4, 11)
# Prior weight in tokens and in documents.
PRIOR_TOKENS, PRIOR_DOCUMENTS = 1000.0, 20.0
# Least log-odds and least number of standard errors of a weight.
LEAST_WEIGHT, LEAST_Z = 1.5, 3.5
# Labelled texts that the weights are learned from at most, which bounds how many there can be.
LEARNED_ROWS = 500_000
# Cost of a word without a weight.
GAP_COST = 0.1
# Labelled rows that the final one-variable logistic fit uses at most.
FIT_ROWS = 50_000
LETTERS = re.compile(r"[^\W\d_]+")


def features(word: Column) -> Column:
    """The whole word, marked by a final "$", and its beginnings."""
    stems = [F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in STEMS]
    return F.array_compact(F.array(F.concat(word, F.lit("$")), *stems))


def log_odds(toxic: str, clean: str, all_toxic: float, all_clean: float, prior: float) -> tuple[Column, Column]:
    """Smoothed log-odds of a feature between the classes, and its standard error."""
    share = prior * (F.col(toxic) + F.col(clean)) / (all_toxic + all_clean) + 0.1
    a, b = F.col(toxic) + share, F.col(clean) + share
    return F.log(a / (all_toxic + prior)) - F.log(b / (all_clean + prior)), F.sqrt(1 / a + 1 / b)


def learn_weights(labelled: DataFrame) -> dict[str, tuple[float, float]]:
    """(z, weight) of every feature that marks toxic texts for sure, from rows (text, toxic)."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    rows = labelled.select(words.alias("words"), F.col("toxic").cast("int").alias("t"))

    def counted(found: Column, t: str, c: str) -> DataFrame:
        return rows.select("t", F.explode(found).alias("word")).groupBy("word").agg(
            F.sum("t").alias(t), F.sum(1 - F.col("t")).alias(c))

    both = counted(F.col("words"), "yt", "yc").join(counted(F.array_distinct("words"), "dt", "dc"), "word")
    columns = ["yt", "yc", "dt", "dc"]
    table = stored(both.select(F.explode(features(F.col("word"))).alias("feature"), *columns)
                   .groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]))
    tokens = table.where("endswith(feature, '$')").agg(F.sum("yt"), F.sum("yc")).first()
    docs = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    weight, _ = log_odds("yt", "yc", tokens[0] or 0, (tokens[1] or 0) + 1, PRIOR_TOKENS)
    by_documents, error = log_odds("dt", "dc", docs[0], docs[1] + 1, PRIOR_DOCUMENTS)
    sure = (table.where("dt >= 2").select("feature", weight.alias("weight"), (by_documents / error).alias("z"))
            .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("z") >= LEAST_Z)))
    return {row.feature: (row.z, row.weight) for row in sure.collect()}


def maximal_segments(places: list[int], weights: list[float], gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first place, last place, score) in linear time.

    Places between those listed cost ``gap_cost`` each. A candidate keeps the running
    totals before and after it. A new one swallows earlier ones as long as one starts
    lower and ends lower than it does (Ruzzo and Tompa's condition). Each candidate also
    keeps where the nearest earlier one that starts lower stands, so that the search
    passes over those between.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, weight in zip(places, weights):
        total -= gap_cost * (place - last - 1)
        first, before, total, last = place, total, total + weight, place
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            first, _, before, _, lower = found[at]
            del found[at:]
            at = lower
        found.append((first, place, before, total, at))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def with_passages(df: DataFrame, weights: dict[str, tuple[float, float]], text: str) -> DataFrame:
    """Replace the text by ``n_tokens`` and ``passages``, an array of (first, last, score) by word number."""

    @F.pandas_udf("n_tokens int, passages array<struct<first:int,last:int,score:double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}

        def weigh(word: str) -> float:
            hits = [weights[f] for f in (word + "$", *(word[:n] for n in STEMS if n <= len(word))) if f in weights]
            return max(hits)[1] if hits else 0.0

        for batch in batches:
            sizes, passages = [], []
            for value in batch:
                words = LETTERS.findall(value.lower()) if value else []
                for word in set(words).difference(known):
                    known[word] = weigh(word)
                scores = np.fromiter(map(known.__getitem__, words), dtype=float, count=len(words))
                places = np.flatnonzero(scores)
                sizes.append(len(words))
                passages.append([{"first": a, "last": b, "score": s} for a, b, s in maximal_segments(
                    places.tolist(), scores[places].tolist(), GAP_COST)])
                if len(known) > 200_000:
                    known.clear()
            yield pd.DataFrame({"n_tokens": sizes, "passages": passages})

    others = [c for c in df.columns if c != text]
    return df.select(*others, scan(F.col(text)).alias("s")).select(*others, "s.*")


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic curve: Newton steps, halved until the loss falls."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)

    def loss(b: np.ndarray) -> float:
        z = design @ b
        return float(np.sum(np.logaddexp(0, z) - y * z) + 0.05 * b @ b)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (y - p) - 0.1 * beta)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-6:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 1e-3), float(beta[1])


def score_toxicity(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """(key, score, passages) for every row of ``df``, learned from ``labels`` (key, label 0 or 1).

    ``score`` is the probability that the label is 1; ``passages`` lists the
    significant toxic passages by word number with their calibrated scores. Null and
    empty texts have none and get the lowest score. Labels that are null, or whose key
    has no row, are ignored; of different labels of one key, toxic counts. Without any toxic label every score is low. Other
    columns are ignored; an empty table gives an empty one.
    """
    rows = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    known = small_side(labels.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("toxic"))
                       .where("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    taught = known.orderBy(F.xxhash64("id"), "id").limit(LEARNED_ROWS)
    scanned = stored(with_passages(rows, learn_weights(rows.join(taught, "id")), "text"))

    best = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    judged = stored(scanned.select("id", "n_tokens", "passages", best.alias("best")).join(known, "id"))
    # Harmless texts: beyond their 90% point, scores fall off exponentially. The rate
    # comes from the median excess, which a few mislabelled texts cannot move.
    clean = judged.where("toxic = 0")
    bound = clean.agg(F.percentile_approx("best", 0.9, 10_000), F.avg("n_tokens")).first()
    edge, usual = float(bound[0] or 0.0), max(float(bound[1] or 1.0), 1.0)
    excess = clean.where(F.col("best") > edge).agg(F.percentile_approx(F.col("best") - edge, 0.5, 10_000)).first()[0]
    rate = min(1.0, math.log(2) / max(float(excess or 1.0), 0.1))
    # Score at which a text of n words is expected to hold one such segment by chance.
    chance = rate * edge + math.log(0.1) - math.log(usual)

    def significant(passages: Column, size: Column) -> Column:
        calibrated = F.transform(passages, lambda p: F.struct(
            p["first"].alias("first"), p["last"].alias("last"),
            (rate * p["score"] - chance - F.log(F.greatest(size, F.lit(1)))).alias("score")))
        return F.filter(calibrated, lambda p: p["score"] > 0)

    def evidence(passages: Column) -> Column:
        return F.log1p(F.coalesce(F.array_max(F.transform(passages, lambda p: p["score"])), F.lit(0.0)))

    fit = (judged.select(evidence(significant(F.col("passages"), F.col("n_tokens"))).alias("x"), "toxic", "id")
           .orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toPandas())
    slope, offset = fit_logistic(fit["x"].to_numpy(float), fit["toxic"].to_numpy(float)) if len(fit) else (1.0, -3.0)
    marked = scanned.select("id", significant(F.col("passages"), F.col("n_tokens")).alias("passages"))
    return marked.select(F.col("id").alias(key), (1 / (1 + F.exp(-(slope * evidence(F.col("passages")) + offset))))
                         .alias("score"), "passages")
