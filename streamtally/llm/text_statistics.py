"""Per-document text statistics as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 3


def words_of(text: Column) -> Column:
    """Words separated by ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_word_count(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from an array of window hashes.

    Each hash is rounded down to a multiple of the array's size and its position
    added, so that sorting plain numbers puts equal windows side by side. The
    positions of those with an equal neighbour give the number of words they cover.
    """
    size = F.size(windows).cast("long")
    keys = F.sort_array(F.transform(windows, lambda h, at: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), size) + at))

    def covered(ordered: Column) -> Column:
        def window(key: Column) -> Column:
            return key - F.pmod(key, size)

        repeated = F.filter(ordered, lambda key, at: (window(key) == window(F.get(ordered, at - 1)))
                            | (window(key) == window(F.get(ordered, at + 1))))
        places = F.sort_array(F.transform(repeated, lambda key: F.pmod(key, size)))
        return F.transform(F.array(places), lambda ps: F.aggregate(
            F.transform(ps, lambda p, at: F.least(F.lit(WINDOW), F.coalesce(F.get(ps, at + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda a, b: a + b))[0]

    distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(distinct, F.lit(0).cast("long")).otherwise(F.transform(F.array(keys), covered)[0])


def with_text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace column ``text`` by n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null or empty text has none of any. All other columns are kept; a column
    that bears one of the new names is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    n = F.size("_words")
    windows = F.when(n >= WINDOW, F.transform(
        F.slice(F.col("_words"), 1, F.greatest(n - WINDOW + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))
    counted = (
        df.withColumn("_words", words_of(whole))
        .withColumns({
            "n_symbols": F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", "")),
            "n_dup_lines": repeated_line_count(whole),
            "_windows": windows,
        })
        .withColumns({
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_repeat_words": repeated_word_count(F.col("_windows")).cast("long"),
            "n_symbols": F.col("n_symbols").cast("long"),
            "n_dup_lines": F.col("n_dup_lines").cast("long"),
        })
    )
    return counted.drop("_words", "_windows", text)
