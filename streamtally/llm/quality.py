"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document's statistics become a vector. For every group of documents the mean
and scatter of its densest part are estimated by concentration steps (the fast
minimum-covariance-determinant method): keep the documents nearest to the current
centre, estimate anew from them, repeat. A document far from its group's centre by
Mahalanobis distance is rejected. Only built-in expressions and aggregates run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import small_side, stored
from streamtally.llm.text_statistics import with_text_statistics

# Transformed statistics and the least spread each is taken to have in any group.
# The floors keep a group in which a statistic never varies from rejecting
# documents for a trifle.
FEATURES: dict[str, tuple[str, float]] = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("asinh(50 * n_symbols / word_chars)", 0.3),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.2),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.08),
}
# The 99.99% point of chi-square with one degree of freedom per feature.
FAR = 23.51
# Share of a group taken as its core, and how often the core is chosen anew.
CORE_SHARE = 0.75
STEPS = 3
# Smaller groups are pooled by language, and small pools into one.
LEAST_GROUP = 50
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def square_distance(names: list[str]) -> Column:
    """Squared length of (x - centre) after scaling by the group's inverse Cholesky factor."""
    total = F.lit(0.0)
    for i in range(len(names)):
        scaled = F.lit(0.0)
        for j in range(i + 1):
            scaled = scaled + F.col(f"w{i}{j}") * (F.col(names[j]) - F.col(f"m{j}"))
        total = total + scaled * scaled
    return total


def with_inverse_factor(scatter: DataFrame, size: int) -> DataFrame:
    """Turn covariances c_ij (j <= i) into w_ij, the inverse of their Cholesky factor."""
    out = scatter
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(size):
        for j in range(i + 1):
            if i == j:
                value = 1 / F.col(f"l{i}{i}")
            else:
                value = F.lit(0.0)
                for k in range(j, i):
                    value = value - F.col(f"l{i}{k}") * F.col(f"w{k}{j}")
                value = value / F.col(f"l{i}{i}")
            out = out.withColumn(f"w{i}{j}", value)
    return out.drop(*[f"{kind}{i}{j}" for kind in "cl" for i in range(size) for j in range(i + 1)])


def group_of(sound: DataFrame) -> DataFrame:
    """Give each pair of language and source its group: itself, its language's pool, or the common pool."""
    small = F.when(F.col("n") < LEAST_GROUP, F.col("n"))
    return (
        sound.groupBy("_pair", "_pool").agg(F.count("*").alias("n"))
        .withColumn("pooled", F.sum(small).over(Window.partitionBy("_pool")))
        .select("_pair", F.when(F.col("n") >= LEAST_GROUP, F.col("_pair"))
                .when(F.col("pooled") >= LEAST_GROUP, F.col("_pool")).otherwise("all").alias("_group")))


def estimate(sound: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Centre and inverse scatter factor of each group's core."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    middle = small_side(sound.groupBy("_group").agg(
        *[F.percentile_approx(c, 0.5, 1000).alias(f"m{i}") for i, c in enumerate(names)]))
    off = small_side(sound.join(middle, "_group").groupBy("_group").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(len(names))],
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"m{i}")), 0.5, 1000).alias(f"d{i}")
          for i, c in enumerate(names)]))
    # 1.4826 turns the median deviation of normal data into a standard deviation.
    current = off.select("_group", *[f"m{i}" for i in range(len(names))], *[
        (1 / F.sqrt(F.pow(1.4826 * F.col(f"d{i}"), 2) + floors[i] ** 2) if i == j else F.lit(0.0)).alias(f"w{i}{j}")
        for i, j in pairs])
    for _ in range(STEPS):
        current = small_side(current)
        placed = sound.join(current, "_group").select("_group", *names, square_distance(names).alias("_d"))
        radius = small_side(placed.groupBy("_group").agg(F.percentile_approx("_d", CORE_SHARE, 1000).alias("_r")))
        core = placed.join(radius, "_group").where("_d <= _r")
        moments = core.groupBy("_group").agg(
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)],
            *[(F.covar_pop(names[i], names[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
              for i, j in pairs])
        current = with_inverse_factor(moments, len(names))
    return small_side(current)


def judge_quality(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  far: float = FAR) -> DataFrame:
    """Replace the text by its statistics and add ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and texts in which over half the
    words lie in repeated three-word windows; they take no part in the estimates.
    The others are kept unless ``distance``, the squared Mahalanobis distance from
    their group's core, exceeds ``far``. Null and empty texts fail. A null language
    or source is a value like any other. One row comes out for each row that goes
    in; an empty table gives an empty one. Input columns are kept, except that a
    column with the name of a new one is replaced.
    """
    names, floors = list(FEATURES), [floor for _, floor in FEATURES.values()]
    own = [c for c in df.columns if c != text]
    rows = df.select(F.struct(*[f"`{c}`" for c in own]).alias("_row"), F.col(f"`{text}`").alias("_text"),
                     F.to_json(F.array(F.col(f"`{lang}`"), F.col(f"`{source}`"))).alias("_pair"),
                     F.to_json(F.array(F.col(f"`{lang}`"))).alias("_pool"))
    counted = stored(with_text_statistics(rows, "_text").withColumn(
        "base_failed", (F.col("n_words") < FEWEST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))))
    vectors = counted.where("not base_failed").select(
        "_pair", "_pool", *[F.expr(rule).alias(c) for c, (rule, _) in FEATURES.items()])
    groups = small_side(group_of(vectors))

    cores = estimate(vectors.join(groups, "_pair"), names, floors)
    valued = counted.join(groups, "_pair", "left").withColumns(
        {c: F.when(~F.col("base_failed"), F.expr(rule)) for c, (rule, _) in FEATURES.items()})
    placed = valued.join(cores, "_group", "left").withColumn("distance", square_distance(names))
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    return placed.select(
        *[F.col("_row")[c].alias(c) for c in own if c not in [*new, "kept"]], *new,
        (~F.col("base_failed") & (F.col("distance") <= far)).alias("kept"))
