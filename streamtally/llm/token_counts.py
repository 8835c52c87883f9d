"""Token counts of whole texts, looked up piece by piece where the texts lie.

A byte-level BPE tokenizer cuts a text into pieces (words with their leading space,
numbers, punctuation, white space) and encodes each by itself, so a text's count is the
sum of its pieces' counts. Two tiers answer for a piece: a broadcast hash table of the
corpus' frequent pieces, and a cache in each Python worker that encodes the others when
they first occur. The pieces never leave their task; only each task's short summary of
its frequent ones is combined to choose the table.
"""

from __future__ import annotations

import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Pieces in the broadcast table, and the longest that it or a cache holds. They bound the table to a few megabytes.
TABLE_SIZE, LONGEST = 1 << 15, 32
# Pieces that a task's summary holds before its rare half goes, and that a worker's cache holds before it starts anew.
HELD = 1_000_000
# Characters of a long text that are looked at together.
CHUNK = 1 << 20
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def split_pattern() -> str:
    """The usual split of byte-level BPE, written for the standard library's fast matcher."""
    numbers = "".join(c for c in map(chr, range(1 << 16)) if unicodedata.category(c) in ("Nl", "No"))
    return (rf" ?[^\W\d_{numbers}]++| ?[\d{numbers}]++|'(?:s|t|re|ve|m|ll|d)"
            rf"| ?(?:[^\w{SPACE}]|_)++|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def settled(character: str) -> bool:
    """Whether every version of Unicode takes the character for a letter, or a number, or neither.

    The library may know another version than Python: what is unassigned here or became a
    letter or number late may differ. Numbers beyond the basic plane are not in the pattern.
    """
    now, first = unicodedata.category(character), unicodedata.ucd_3_2_0.category(character)
    same = now[0] == first[0] or now[0] not in "LN" and first[0] not in "LN"
    return now != "Cn" and same and (character < "\U00010000" or now[0] != "N")


def chunks(text: str | None) -> Iterator[str]:
    """The text in parts of about ``CHUNK`` characters, cut before white space that ends a word, where pieces end too."""
    text, start = text or "", 0
    while len(text) - start > CHUNK:
        cut = re.compile(rf"(?<=[^{SPACE}])[{SPACE}]").search(text, start + CHUNK)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class PieceLengths(dict):
    """Token count by piece: the frequent ones as given, others encoded when first asked for."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer, pattern: str):
        super().__init__(frequent)
        self.frequent, self.tokenizer, self.split = frequent, tokenizer, re.compile(pattern).findall
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.characters: set[str] = set()
        # Without the library's splitting and bookkeeping a piece is encoded several times faster.
        self.spelled, self.merged = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str, tokenizer.model.tokenize

    def __missing__(self, piece: str) -> int:
        count = len(self.merged(self.spelled(piece)[0][0]))
        if len(piece) <= LONGEST:
            if len(self) >= HELD + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count

    def splits_alike(self, text: str) -> bool:
        """Whether the library is sure to cut the text as the pattern does."""
        if any(token in text for token in self.special):
            return False
        if not self.characters.issuperset(text):
            new = set(text) - self.characters
            if not all(map(settled, new)):
                return False
            self.characters |= new
        return True

    def tokens(self, text: str | None) -> int:
        """Tokens of a whole text; what the library may cut in its own way goes to it undivided."""
        return sum(sum(map(self.__getitem__, self.split(part))) if self.splits_alike(part)
                   else len(self.tokenizer.encode(part, add_special_tokens=False)) for part in chunks(text))


# This process' cache, under the number of the broadcast table it belongs to.
_caches: dict[int, PieceLengths] = {}


def frequent_pieces(texts: DataFrame, pattern: str, size: int = TABLE_SIZE) -> list[str]:
    """About the ``size`` most frequent pieces of column ``text``; of each task those that hold a ``size``-th of its pieces."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts, total = re.compile(pattern).findall, Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                for part in chunks(text.as_py()):
                    pieces = split(part)
                    total += len(pieces)
                    counts.update(pieces)
                if len(counts) > HELD:
                    counts = Counter(dict(counts.most_common(HELD // 2)))
        often = [(p, n) for p, n in counts.items() if n * size >= total and len(p) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in often], pa.string()),
                                          pa.array([n for _, n in often], pa.int64())], names=["piece", "n"])

    found = texts.select("text").mapInArrow(summarize, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row.piece for row in found.orderBy(F.desc("n"), "piece").limit(size).collect()]


def count_tokens(df: DataFrame, tokenizer_json: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``: the tokens of the whole text as the tokenizers library counts them, without added ones.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. The strings of special
    tokens inside a text count as those tokens. Null and empty texts have none. All rows and
    columns are kept, but for a column that bears the new name; an empty table gives an empty one.
    """
    tokenizer, pattern = Tokenizer.from_str(tokenizer_json), split_pattern()
    pieces = frequent_pieces(df.select(F.col(f"`{text}`").alias("text")), pattern)
    table = df.sparkSession.sparkContext.broadcast(
        {piece: len(tokenizer.encode(piece, add_special_tokens=False)) for piece in pieces})
    number = uuid.uuid4().int

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if number not in _caches:
            _caches.clear()
            _caches[number] = PieceLengths(table.value, Tokenizer.from_str(tokenizer_json), pattern)
        for batch in batches:
            yield pd.Series([_caches[number].tokens(value) for value in batch], dtype="int64")

    return df.withColumn(name, counted(F.col(f"`{text}`")))
