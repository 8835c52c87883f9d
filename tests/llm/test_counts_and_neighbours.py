"""Token counts, source divergence and hard negatives against brute force on small rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm import hard_negatives, source_divergence, token_counts


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_counts_equal_the_library(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK", 50)
    texts = [None, "", " ", "\n\n  a\n", "it's we'll I'D 'sa", "a  b   c \t d", "x" * 500, "né ½ ² Ⅷ 漢字 １２ ́e", "\x1c\x85  a",
             "end<|endoftext|> of it  <|endoftext|>", "<|endof", "\U0001F600\U0001F600 ok", "\U000105c0Ꟛ new letters", "🄀 𝟘 𐄇 numbers",
             " ".join(random.Random(1).choices(["harbour", "Boot", "niño", "42", "--", "\n"], k=400))]
    rows = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts * 2)], "doc_id long, text string, piece string, n int")
    found = token_counts.count_tokens(rows, tokenizer_json)
    assert found.columns == ["doc_id", "text", "piece", "n", "n_tokens"]
    library = Tokenizer.from_str(tokenizer_json)
    expected = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts * 2)}
    assert {r.doc_id: r.n_tokens for r in found.collect()} == expected
    assert token_counts.count_tokens(rows.limit(0), tokenizer_json).count() == 0


def test_settled_characters_split_like_the_library(tokenizer_json):
    library, split = Tokenizer.from_str(tokenizer_json).pre_tokenizer, re.compile(token_counts.split_pattern())
    for point in [*range(0x3100), *range(0xF900, 0x10400), *range(0x1D7C0, 0x1F700)]:
        if not 0xD800 <= point < 0xE000 and token_counts.settled(chr(point)):
            probe = f"a{chr(point)}1{chr(point)}!{chr(point)} "
            assert [at for _, (at, _) in library.pre_tokenize_str(probe)] == [m.start() for m in split.finditer(probe)], hex(point)


def differences(rows, least_documents, most_terms):
    """Every price worked out one by one."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= least_documents)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def price(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(sum(price(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(price(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, most_terms)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


@pytest.mark.parametrize("block_terms, bundle_sources", [(4, 2), (1 << 12, 32)])
def test_source_divergence_equals_single_prices(spark, monkeypatch, block_terms, bundle_sources):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(source_divergence, "BUNDLE_SOURCES", bundle_sources)
    draw = random.Random(3)
    words = ["Boat", "boat", "stone", "é", "É", "漢字", "it's", "a1b", "wall", "slow", "grey", "quay"]
    rows = [(" ".join(draw.choices(words[source % 3:], k=draw.randrange(30))), "en", f"s{source}") for source in range(7) for _ in range(9)]
    rows += [(None, "en", "silent"), ("", None, None), ("boat", None, "x"), ("unheard", "de", "one"), ("words", "de", "two"), *rows[:3]]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = source_divergence.source_divergence(df, least_documents=5, most_terms=4)
    got = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == differences(rows, 5, 4)
    assert source_divergence.source_divergence(df.limit(0)).count() == 0


def test_equal_runs_of_counts_share_their_nodes():
    trees = source_divergence.CountTrees(np.array([[1, 2] * 8, [1, 2] * 8, [1, 2] * 4 + [0, 0] * 4]))
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert [len(level) for level in trees.levels] == [2, 2, 2, 2]
    pairs, steps = trees.walk(0, 1)
    assert len(pairs) == 2 and [len(s) for s in steps] == [1, 1, 1, 1]


def best_by_hand(rows, is_anchor):
    """All scores of every anchor, sorted."""
    usable = {}
    for key, vector, label in sorted((r for r in rows if r[0] is not None and r[1] and r[2] is not None and all(
            x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[2], r[1])):
        usable.setdefault(key, (np.floor(256 * np.array(vector, dtype=float)).astype(int), label))
    out = set()
    for key, (vector, label) in usable.items():
        if is_anchor(key):
            scores = sorted((-int(vector @ v), k, other) for k, (v, other) in usable.items() if k != key)
            for score, positive, _ in [s for s in scores if s[2] == label][:5]:
                near = [s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
                out |= {(key, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(near, 1)}
    return out


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 12)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 20)) + 0.6
    rows = [(i, (centres[i % 4] + draw.normal(size=20)).round(2).tolist(), int(i % 4 if i % 7 else (i + 1) % 4)) for i in range(300)]
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(40)] + [rows[0], (3, rows[8][1], 0)]
    rows += [(2000, None, 1), (2004, [None] * 20, 1), (2008, [float("nan")] * 20, 1), (2012, rows[1][1], None), (None, rows[1][1], 1),
             (2016, [0.0] * 20, 2), (2020, (-centres[0]).tolist(), 2)]
    df = spark.createDataFrame([(*r, "x", 2) for r in rows], "vec_id long, embedding array<double>, label int, id string, v int")
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 4 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == best_by_hand(rows, lambda k: k % 4 == 0)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 4 == 0).count() == 0
