"""How far the sources of a language differ in their words, and by which words.

Word counts of all sources are laid over the same numbered terms as segment trees. Trees
are hash-consed: equal runs of counts are one node, however many sources and places hold
them. Two trees are then compared by walking both at once; a pair of nodes met before is
not walked again but costs what it did the first time.

The terms of a language are dealt to blocks and its sources to bundles. One task holds
the trees of two bundles over one block of terms, so neither a large vocabulary nor many
sources meet in one task.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import small_side, stored

# A term is a run of ASCII letters and characters beyond ASCII; only A to Z are lower-cased.
TERM = rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 10
# Shares are whole numbers of this unit, each count enlarged by two.
UNIT, EXTRA = 1_000_000_000, 2
# Terms in a block and sources in a bundle, on average.
BLOCK_TERMS, BUNDLE_SOURCES = 1 << 12, 32
# Terms that a counting task holds before it passes on their counts.
HELD = 8_000_000


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) from rows (text, lang, source), combined within each task."""

    def combined(terms: list[pa.Array], sizes: list[int], groups: list[tuple[str, str]]) -> pa.RecordBatch:
        coded = pa.chunked_array(terms, pa.binary()).combine_chunks().dictionary_encode()
        width, code = max(1, len(coded.dictionary)), coded.indices.to_numpy().astype(np.int64)
        names = {group: i for i, group in enumerate(dict.fromkeys(groups))}
        group = np.array([names[g] for g in groups], dtype=np.int64)
        document = np.repeat(np.arange(len(sizes)), sizes)
        found, n = np.unique(group[document] * width + code, return_counts=True)
        once, _ = np.unique(document * width + code, return_counts=True)
        # Each document once per term: the same pairs of group and term come out, in the same order.
        _, documents = np.unique(group[once // width] * width + once % width, return_counts=True)
        langs, sources = (pa.array([g[i] for g in names], pa.string()) for i in range(2))
        return pa.RecordBatch.from_arrays(
            [langs.take(pa.array(found // width)), sources.take(pa.array(found // width)),
             coded.dictionary.take(pa.array(found % width)).cast(pa.string()), pa.array(n), pa.array(documents)],
            names=["lang", "source", "term", "n", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, terms, sizes, groups, held = re.compile(TERM).findall, [], [], [], 0
        for batch in batches:
            for text, lang, source in zip(batch.column(0), *(column.to_pylist() for column in batch.columns[1:])):
                # Bytes know no other capitals than A to Z, and all bytes of characters beyond ASCII are in the pattern.
                found = find(text.as_py().lower())
                terms.append(pa.array(found, pa.binary()))
                sizes.append(len(found))
                groups.append((lang, source))
                held += len(found)
                if held > HELD:
                    yield combined(terms, sizes, groups)
                    terms, sizes, groups, held = [], [], [], 0
        if held:
            yield combined(terms, sizes, groups)

    return documents.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term string, n bigint, documents bigint").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: int, total: int, terms: int) -> int:
    """A term's smoothed share of all occurrences, in units, rounded down, plus one."""
    return 1 + UNIT * (count + EXTRA) // (total + EXTRA * terms)


def price(p: int, q: int) -> int:
    """What one term adds to the distance of two sources."""
    return (p - q) * (p - q) // (p + q)


class CountTrees:
    """Segment trees over the columns of ``counts``, one per row, that share equal nodes.

    ``levels[0]`` lists the children (two nodes of the level below) of the nodes that span all
    columns; the children of the last level are counts. Columns beyond the last term hold -1.
    """

    def __init__(self, counts: np.ndarray):
        depth = max(1, int(counts.shape[1] - 1).bit_length())
        padded = np.full((len(counts), 1 << depth), -1, dtype=np.int64)
        padded[:, :counts.shape[1]] = counts
        self.counts, nodes = np.unique(padded, return_inverse=True)
        nodes, self.levels = nodes.reshape(padded.shape), []
        for _ in range(depth):
            width = int(nodes.max()) + 1
            pairs, parents = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            self.levels.insert(0, np.stack([pairs // width, pairs % width], axis=1))
            nodes = parents.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def walk(self, a: int, b: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Distinct pairs of counts under the trees ``a`` and ``b``, and how to add up their prices.

        Each level keeps every pair of nodes once; the second result gives, level by level,
        where the pairs of children of each pair lie.
        """
        pairs, steps = np.array([[self.roots[a], self.roots[b]]]), []
        for children in self.levels:
            below = np.concatenate([children[pairs[:, 0]], children[pairs[:, 1]]], axis=1)[:, [0, 2, 1, 3]].reshape(-1, 2)
            width = int(below.max()) + 1
            keys, places = np.unique(below[:, 0] * width + below[:, 1], return_inverse=True)
            pairs = np.stack([keys // width, keys % width], axis=1)
            steps.append(places.reshape(-1, 2))
        return self.counts[pairs], steps


def compare(trees: CountTrees, a: int, b: int, totals: list[int], terms: int) -> int:
    """Sum of the prices of all terms between the rows ``a`` and ``b``."""
    leaves, steps = trees.walk(a, b)
    shares = [{c: share(c, total, terms) for c in set(column)} for column, total in
              zip(leaves.T.tolist(), (totals[a], totals[b]))]
    costs = np.array([0 if x < 0 else price(shares[0][x], shares[1][y]) for x, y in leaves.tolist()], dtype=np.int64)
    for places in reversed(steps):
        costs = costs[places].sum(axis=1)
    return int(costs[0])


def outstanding(trees: CountTrees, row: int, whole: int, totals: list[int], terms: int, most: int) -> list[tuple[int, int]]:
    """(column, price) of the terms that ``row`` has more of than the language ``whole``, the dearest ``most`` and their ties.

    Each pair of nodes knows the dearest price below it, so only the ways to those are followed.
    """
    leaves, steps = trees.walk(row, whole)

    def gain(count: int, all_count: int) -> int:
        p, q = share(count, totals[row], terms), share(all_count, totals[whole], terms)
        return price(p, q) if count > 0 and p > q else -1

    best = [np.array([gain(x, y) for x, y in leaves.tolist()], dtype=np.int64)]
    for places in reversed(steps):
        best.append(best[-1][places].max(axis=1))
    best.reverse()
    found, columns, least = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), -1
    for places, dearest in zip(steps, best[1:]):
        found, columns = places[found].ravel(), np.repeat(columns * 2, 2) + np.tile([0, 1], len(columns))
        values = dearest[found]
        if len(values) > most:
            # Different nodes hold different terms, so the dearest of as many nodes bound the result.
            least = max(least, int(np.partition(values, -most)[-most]))
        near = values >= max(least, 0)
        found, columns = found[near], columns[near]
    return list(zip(columns.tolist(), best[-1][found].tolist()))


def divergence_parts(rows: pd.DataFrame, most_terms: int) -> pd.DataFrame:
    """Prices over one block of terms between the sources of two bundles, and the block's outstanding terms.

    ``rows`` holds a head (without term) with the total count and number of terms for the
    language (``whole``) and each source, and the count ``n`` of every term that they have.
    """
    left, right = int(rows["left"].iloc[0]), int(rows["right"].iloc[0])
    heads = rows[rows["term"].isna()].sort_values(["whole", "source"])
    names = list(zip(heads["whole"].tolist(), heads["source"].tolist()))
    at = {name: i for i, name in enumerate(names)}
    counted = rows[rows["term"].notna()]
    language = counted[counted["whole"]].sort_values(["n", "term"], ascending=[False, True])
    column = {term: i for i, term in enumerate(language["term"])}
    counts = np.zeros((len(names), max(1, len(column))), dtype=np.int64)
    if column:
        counts[[at[name] for name in zip(counted["whole"], counted["source"])],
               [column[term] for term in counted["term"]]] = counted["n"]
    trees, totals, terms = CountTrees(counts), heads["total"].tolist(), int(heads["terms"].iloc[0])
    bundle, spelled, whole, out = heads["bundle"].tolist(), list(column), len(names) - 1, []
    for a in range(whole):
        for b in range(a + 1, whole):
            if left == right or bundle[a] != bundle[b]:
                value = compare(trees, a, b, totals, terms) if column else 0
                out += [(names[a][1], "pair", names[b][1], value), (names[b][1], "pair", names[a][1], value)]
        if left == right and column:
            found = [(-value, spelled[c]) for c, value in outstanding(trees, a, whole, totals, terms, most_terms)]
            out += [(names[a][1], "term", term, -value) for value, term in heapq.nsmallest(most_terms, found)]
    result = pd.DataFrame(out, columns=["source", "part", "item", "value"])
    return result.assign(lang=rows["lang"].iloc[0])[["lang", "source", "part", "item", "value"]]


def source_divergence(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, most_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part "pair" lists every other source of the language with the distance of the two, part
    "term" the ``most_terms`` terms that the source uses more than its language does. Only terms
    in ``least_documents`` documents of the language count. The largest value has rank 1; of
    equal values the first item by its bytes. Null texts, languages and sources are
    empty ones; a source without terms has a distance like any other. Repeated rows count each;
    other columns are ignored; an empty table gives an empty one.
    """
    documents = df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                            for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    counts = stored(count_terms(documents))
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= least_documents).select("lang", "term", "n"))
    own = stored(counts.select("lang", "source", "term", "n").join(kept.select("lang", "term"), ["lang", "term"]))

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("whole_total"))
    groups = documents.select("lang", "source").distinct().join(
        own.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    # Joined by broadcast while they are few, as a shuffle by language alone would leave all blocks of one in one task.
    languages = small_side(groups.groupBy("lang").agg(F.count("*").alias("sources")).join(sizes, "lang", "left").select(
        "lang", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("whole_total", F.lit(0)).alias("whole_total"),
        F.ceil(F.greatest(F.coalesce("terms", F.lit(0)), F.lit(1)) / BLOCK_TERMS).alias("blocks"),
        F.ceil(F.col("sources") / BUNDLE_SOURCES).alias("bundles")))

    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    def shaped(rows: DataFrame, whole: bool, term: str, n: str, total: str, blocks: Column) -> DataFrame:
        return rows.join(languages, "lang").select(
            "lang", F.lit(whole).alias("whole"), (F.lit("") if whole else F.col("source")).alias("source"),
            (F.lit(-1).cast("long") if whole else F.pmod(F.xxhash64("source"), F.col("bundles"))).alias("bundle"),
            F.expr(term).alias("term"), F.expr(n).alias("n"), F.expr(total).alias("total"), "terms", "bundles",
            blocks.alias("block"))

    # A head for each source and language tells every block about it, even where it has no term.
    heads = ("cast(null as string)", "0L")
    rows = (shaped(groups, False, *heads, "coalesce(total, 0L)", every_block)
            .union(shaped(languages.select("lang"), True, *heads, "whole_total", every_block))
            .union(shaped(own, False, "term", "n", "0L", block))
            .union(shaped(kept, True, "term", "n", "0L", block)))
    # A bundle meets itself and every other one; the language is present at all meetings.
    bundles = F.sequence(F.lit(0).cast("long"), F.col("bundles") - 1)
    meetings = F.filter(F.flatten(F.transform(bundles, lambda i: F.transform(
        F.sequence(i, F.col("bundles") - 1), lambda j: F.struct(i.alias("left"), j.alias("right"))))),
        lambda m: F.col("whole") | (m["left"] == F.col("bundle")) | (m["right"] == F.col("bundle")))
    parts = rows.withColumn("m", F.explode(meetings)).select(
        "lang", "block", "m.left", "m.right", "whole", "source", "bundle", "term", "n", "total", "terms")
    priced = parts.groupBy("lang", "block", "left", "right").applyInPandas(
        lambda part: divergence_parts(part, most_terms), "lang string, source string, part string, item string, value long")
    summed = priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
