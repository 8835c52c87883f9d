"""Language identification by fusing text, declared language, address suffix and host.

The text gives a likelihood per language from hashed byte trigrams. Beside the
languages stands a class for all other text, with the same bytes in random order: what
resembles no language more than that has none. The declared
language counts as evidence of stated reliability. The prior comes from the other
documents of the same host: languages are counted per host, per address suffix and
overall by grouped aggregation, and each level is smoothed towards the one above it.
"""

from __future__ import annotations

import ctypes
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import small_side, stored

BUCKETS = 1 << 16
# Texts that must be declared to be in a language for it to be learned.
LEAST_DECLARED = 10
# Share of a language's trigrams that are taken to be bytes in random order.
RANDOM_SHARE = 0.3
# Text bytes whose trigrams are looked up at once.
CHUNK_BYTES = 1 << 19
# Overlapping trigrams repeat much of each other's evidence.
TRIGRAM_WEIGHT = 1 / 3
# Chance that a declared language is right.
DECLARED_TRUST = 0.9
# Documents of the level above that a host's or suffix's own counts are mixed with.
SMOOTHING = 10.0


def return_memory() -> None:
    """Give memory that was freed in this process back to the system.

    Spark keeps its Python workers for later tasks; until then they would hold as
    much memory as their largest batch took, beside steps that need it in the JVM.
    """
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call, and only it needs it.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def trigrams(batch: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, bytes]]:
    """Runs of rows: first row, trigram buckets of all their bytes, the rows' byte counts, and the bytes.

    The last two bytes of a row start no trigram and get the bucket after the last.
    """
    start = 0
    while start < len(batch):
        texts, size = [], 0
        while start + len(texts) < len(batch) and (not texts or size < CHUNK_BYTES):
            texts.append((batch[start + len(texts)].as_py() or "").lower().encode())
            size += len(texts[-1])
        joined = b"".join(texts)
        data = np.frombuffer(joined + b"\0\0", dtype=np.uint8).astype(np.uint32)
        buckets = (((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> 16).astype(np.int32)
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        for back in (1, 2):
            buckets[ends[lengths >= back] - back] = BUCKETS
        yield start, buckets, lengths, joined
        start += len(texts)


def random_trigrams(byte_counts: np.ndarray) -> np.ndarray:
    """Probability of each trigram bucket if bytes follow each other at random."""
    share = (byte_counts + 0.5) / (byte_counts + 0.5).sum()
    pairs, last = np.outer(share, share).ravel(), np.arange(1 << 16, dtype=np.uint32)
    return sum(np.bincount((np.uint32(first << 16) | last) * np.uint32(2654435761) >> 16, pairs * share[first], BUCKETS)
               for first in range(256))


def declared_language(tag: Column) -> Column:
    """The language of a tag such as "en", "EN" or "en-GB"; null for anything else."""
    return F.lower(F.nullif(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?:[-_].*|\s*)$", 1), F.lit("")))


def page_evidence(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add what a web page tells of its language: ``text``, ``declared``, ``host`` and address ``suffix``.

    ``text`` is the page without markup, scripts, styles and character references;
    ``declared`` is the ``lang`` attribute of its root, ``suffix`` the last label of the
    host's name. What a page lacks is null.
    """
    def first(column: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(F.col(f"`{column}`"), pattern, 1), F.lit(""))

    host = F.lower(first(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"))
    markup = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^>]*>|&#?\w+;"
    return pages.withColumns({
        "text": F.regexp_replace(F.col(f"`{page}`"), markup, " "), "host": host,
        "declared": first(page, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([\w-]+)"""),
        "suffix": F.nullif(F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)\.?$", 1), F.lit(""))})


def learn_trigrams(labelled: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-probability of each trigram bucket per language, and last in other text, from rows (text, language)."""
    size = len(languages) * (BUCKETS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 256, dtype=np.int64)
        for batch in batches:
            code = np.array([languages.index(v) for v in batch.column(1).to_pylist()], dtype=np.int64)
            for start, buckets, lengths, joined in trigrams(batch.column(0)):
                rows = np.repeat(code[start:start + len(lengths)], lengths)
                totals[:size] += np.bincount(rows * (BUCKETS + 1) + buckets, minlength=size)
                totals[size:] += np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
        batch = rows = buckets = joined = None
        return_memory()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["cell", "n"])

    # At most one row per language and bucket reaches the driver.
    cells = (labelled.where(F.col("language").isin(*languages)).select("text", "language")
             .mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(size + 256)
    counts[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(float)
    other, seen = random_trigrams(counts[size:]), counts[:size].reshape(len(languages), BUCKETS + 1)[:, :-1]
    # A text must not vouch for itself: trigrams that hardly occur elsewhere count for nothing.
    seen = np.maximum(seen - 2, 0)
    shares = (1 - RANDOM_SHARE) * seen / np.maximum(seen.sum(axis=1, keepdims=True), 1) + RANDOM_SHARE * other
    return np.pad(np.log(np.vstack([shares, other])), ((0, 0), (0, 1))).astype(np.float32)


def with_likelihoods(df: DataFrame, table: np.ndarray, text: str, name: str) -> DataFrame:
    """Add ``name``: log-likelihoods of the text per row of ``table``, the best being 0; null without letters."""

    # The texts stay in Arrow's memory: as Python strings and back, a batch would take several times its size.
    @F.arrow_udf("array<double>")
    def likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.empty((0, len(table)))]
            for _, buckets, lengths, _ in trigrams(batch):
                ends = np.concatenate(([0], np.cumsum(lengths)))
                sums = [np.concatenate(([0.0], np.cumsum(row[buckets], dtype=np.float64)))[ends] for row in table]
                per_row = np.diff(np.stack(sums, axis=1), axis=0) * TRIGRAM_WEIGHT
                found.append(per_row - per_row.max(axis=1, keepdims=True))
            values = np.concatenate(found)
            yield pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(table), values.ravel())
        batch = buckets = sums = None
        return_memory()

    letters = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    return df.withColumn(name, F.when(letters, likelihoods(F.col(f"`{text}`"))))


def chances(logs: Column) -> Column:
    """Probabilities from an array of log weights."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(F.array(weights), lambda w: F.transform(
        w, lambda x: x / F.aggregate(w, F.lit(0.0), lambda total, y: total + y)))[0]


def identify_language(df: DataFrame, text: str = "text", declared: str | None = None, host: str | None = None,
                      suffix: str | None = None, languages: tuple[str, ...] | None = None,
                      table: np.ndarray | None = None, least_confidence: float = 0.5) -> DataFrame:
    """Add ``language``, ``confidence`` and ``accepted`` to every row.

    ``declared``, ``host`` and ``suffix`` name columns, or are absent. ``languages`` are
    codes such as "en"; without them, those that ``LEAST_DECLARED`` rows declare are
    taken. ``table`` holds the trigram model of ``learn_trigrams``; without one it is
    learned from the declared languages. A row without letters (null and empty texts
    too), or that is more likely other text than in any of the languages, has a null
    language, confidence 0 and is not accepted; others are accepted from
    ``least_confidence`` on. A null or unknown declared language is no evidence; rows with a null host
    share their suffix's prior. Input columns are kept, except that one bearing a new
    column's name is replaced; repeated rows stay; an empty table gives an empty one.
    """
    told = declared_language(F.col(f"`{declared}`")) if declared else F.lit(None).cast("string")
    if languages is None:
        found = df.select(told.alias("language")).where("language is not null").groupBy("language").count()
        languages = tuple(sorted(row.language for row in found.where(F.col("count") >= LEAST_DECLARED).collect()))
    classes = (*languages, None)
    if table is None:
        table = learn_trigrams(df.select(F.col(f"`{text}`").alias("text"), told.alias("language")), languages)
    trust = [F.when(told == lang, math.log(DECLARED_TRUST)).when(
        told.isin(*languages), math.log((1 - DECLARED_TRUST) / max(1, len(languages) - 1))).otherwise(0.0)
        for lang in languages]
    # Other text bears any of the tags.
    trust.append(F.when(told.isin(*languages), -math.log(max(1, len(languages)))).otherwise(0.0))
    marked = with_likelihoods(df, table, text, "_logs").withColumns({
        "_host": F.col(f"`{host}`").cast("string") if host else F.lit(None).cast("string"),
        "_suffix": F.coalesce(F.col(f"`{suffix}`").cast("string"), F.lit("")) if suffix else F.lit("")})
    own = marked.withColumn("_evidence", F.zip_with("_logs", F.array(*trust), lambda x, y: x + y)).withColumn(
        "_alone", chances(F.col("_evidence")))

    def summed(rows: DataFrame, keys: list[str], counts: str, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*[F.coalesce(F.sum(F.get(counts, i)), F.lit(0.0))
                                               for i in range(len(classes))])
                                       .alias(name))

    def smoothed(counts: Column, above: Column) -> Column:
        return F.zip_with(counts, above, lambda n, share: n + SMOOTHING * share)

    def shares(counts: Column) -> Column:
        return F.transform(counts, lambda n: n / F.aggregate(counts, F.lit(0.0), lambda total, y: total + y))

    hosts = stored(summed(own.where("_logs is not null"), ["_host", "_suffix"], "_alone", "_counts"))
    suffixes = stored(summed(hosts, ["_suffix"], "_counts", "_total"))
    overall = summed(suffixes, [], "_total", "n").first()["n"]
    even = [(n + 1 / len(classes)) / (sum(overall) + 1) for n in overall]
    levels = small_side(suffixes.select("_suffix", shares(smoothed(
        F.col("_total"), F.array(*[F.lit(x) for x in even]))).alias("_above")))
    counts = small_side(hosts.where("_host is not null"))
    joined = own.join(counts, ["_host", "_suffix"], "left").join(levels, "_suffix", "left")
    # A document is no evidence for itself: its own share leaves the host's counts.
    others = F.zip_with(F.coalesce("_counts", "_alone"), "_alone", lambda n, x: F.greatest(n - x, F.lit(0.0)))
    final = joined.withColumn("_chances", chances(F.zip_with(
        "_evidence", smoothed(others, F.col("_above")), lambda x, prior: x + F.log(prior))))
    likeliest = F.get(F.array(*[F.lit(x).cast("string") for x in classes]),
                      (F.array_position("_chances", F.array_max("_chances")) - 1).cast("int"))
    best = F.when(likeliest.isNotNull(), F.array_max("_chances"))
    kept = [c for c in df.columns if c not in ("language", "confidence", "accepted")]
    return final.select(
        *[F.col(f"`{c}`") for c in kept],
        likeliest.alias("language"),
        F.coalesce(best, F.lit(0.0)).alias("confidence"),
        F.coalesce(best >= least_confidence, F.lit(False)).alias("accepted"))
