"""Operators on texts against brute force, on small rows with odd ones among them."""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from streamtally.llm import byte_bpe, exact_dedup, language_id, line_dedup, packing, quality, simhash, toxicity
from streamtally.llm.components import connected_components
from streamtally.llm.text_statistics import with_text_statistics
from streamtally.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id bigint, text string, lang string, source string, language string, id string, score int"
WORDS = "the old harbour keeps seven quiet boats near grey stone walls under slow winter light".split()


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


TEXTS = [None, "", " \t\n", "one", prose(1, 80), prose(1, 80), prose(1, 80).replace(" ", "\n", 3), prose(2, 300),
         "\n".join([prose(3, 12)] * 4), prose(4, 12) + "\n" + prose(3, 12).replace("e", "a", 1), "é ü 漢字 \U0001F600 it's",
         "x" * 3000 + " " + "ab " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own must neither clash nor get lost.
    return spark.createDataFrame([(i, t, ["en", None][i % 2], "s", "mine", "id", 5) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    """A small made-up vocabulary: all bytes, then merges of frequent letters."""
    merges = [b"th", b"he", b"the", b" t", b" the", b"bo", b"at", b"oat", b"boat", b"ll", b"ab", b"abab", b"xx", b"xxxx"]
    tokens = [bytes([i]) for i in range(256)] + merges
    path = tmp_path_factory.mktemp("vocabulary") / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return byte_bpe.read_ranks(str(path))


def reference_encoding(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_tokens_round_trip(docs, nothing, ranks):
    reference = reference_encoding(ranks)
    coded = byte_bpe.encode(docs, byte_bpe.Merges(ranks)).withColumn("back", byte_bpe.decode(F.col("token_ids"), ranks))
    rows = coded.collect()
    assert len(rows) == len(TEXTS) and {"language", "id", "score"} <= set(coded.columns)
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(TEXTS[row.doc_id] or "")
        assert bytes(row.back).decode() == (TEXTS[row.doc_id] or "")
    assert byte_bpe.encode(nothing, byte_bpe.Merges(ranks)).count() == 0


def test_packing_covers_every_token_once(docs, nothing, ranks):
    reference = reference_encoding(ranks)
    pieces = packing.pack(docs, ranks, length=64).collect()
    sequences, texts = {}, {i: {} for i in range(len(TEXTS))}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        texts[p.doc_id][p.start] = ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, parts in texts.items():
        assert sum((parts[s] for s in sorted(parts)), []) == [*reference.encode_ordinary(TEXTS[i] or ""), 0]
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        total = sum(n for _, n in spans)
        assert total <= 64 and total & (total - 1) == 0
    assert packing.pack(nothing, ranks).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_exact_duplicates(docs, nothing):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(SPACES, " ", text or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_text_statistics(docs):
    for row in with_text_statistics(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = [w for w in re.split(SPACES, text) if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_quality_rejects_outliers_only(spark, nothing):
    vocabulary = [a + b for a in ("stone", "river", "light", "boat") for b in ("s", "side", "ward", "less", "ful", "man")]
    clean = [" ".join(random.Random(i).choices(vocabulary, k=90 + i)) for i in range(60)]
    symbols = [t.replace(" ", "$$$ ") for t in clean[:4]]
    rows = [(i, t, "en", "s", None, None, 1) for i, t in enumerate([*clean, *symbols, None, "", "too short"])]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept or found[i].base_failed for i in range(60)) and sum(found[i].kept for i in range(60)) > 40
    assert not any(found[i].kept for i in range(60, 67))
    assert quality.judge_quality(nothing).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, nothing):
    changed = [prose(9, 400).replace("boats", "boots", n) for n in range(6)]
    extra = spark.createDataFrame([(100 + i, t, *["x"] * 4, 0) for i, t in enumerate(changed)], SCHEMA)
    rows = simhash.near_duplicates(docs.union(extra)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    for doc, text in enumerate(TEXTS):
        words = [w for w in re.split(SPACES, (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert prints[doc] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    names = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    names[a] = names[b] = min(names[a], names[b])
    assert {r.doc_id: r.component_id for r in rows} == names
    assert simhash.near_duplicates(nothing).count() == 0


def test_shared_bytes_are_tallied(spark):
    base = 0x0102030405060708
    others = {5: base ^ 0xFFFFFF, 6: base ^ 0xFFFF, 7: base ^ 0xFF << 48}
    rows = spark.createDataFrame([(fp,) for fp in (base, *others.values())], "fp bigint")

    def partners(least_shared):
        pairs = simhash.sharing_pairs(rows, least_shared).collect()
        assert all(p.a < p.b for p in pairs) and len(set(pairs)) == len(pairs)
        return {n for n, fp in others.items() if (min(base, fp), max(base, fp)) in set(pairs)}

    assert [partners(n) for n in (5, 6, 7)] == [{5, 6, 7}, {6, 7}, {7}]


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(pairs).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (100, 90)}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_band_distance_and_shared_segments():
    rng, left, right = random.Random(5), [], []
    for _ in range(400):
        a = [rng.choice("abc") for _ in range(rng.randint(9, 40))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        left.append("".join(a))
        right.append("".join(b) or "a")
    for a, b, d in zip(left, right, line_dedup.band_distance(left, right, 2)):
        true = edit_distance(a, b)
        assert d == true if true <= 2 else d > 2
        short, long = sorted((a, b), key=len)
        bits, others = line_dedup.pair_parities([a, b]).tolist()
        assert (bits ^ others).bit_count() <= 4 * true
        if true <= 2:
            own = {(len(short) * 3 + i, short[s:s + n]) for i, (s, n) in enumerate(line_dedup.segments(len(short), 2))}
            assert own & {(seed, long[s:s + n]) for seed, s, n in line_dedup.lookups(len(long), 2)}


def test_repeated_lines(docs, nothing):
    found = {r.doc_id: [tuple(x) for x in r.repeats] for r in line_dedup.repeated_lines(docs).collect()}
    assert found[5] == [(0, 4, 0)]
    assert found[8] == [(1, 8, 0), (2, 8, 0), (3, 8, 0)]
    assert found[9] == [(1, 8, 0)]
    cleaned = line_dedup.drop_repeated_lines(docs)
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and texts[0] is None
    assert texts[8] == prose(3, 12) and texts[9] == prose(4, 12) and texts[7] == TEXTS[7]
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_lines_of_rows_with_equal_or_no_keys_stay_apart(spark):
    long = [prose(i, 9) for i in range(20, 26)]
    rows = [(5, f"{long[0]}\n{long[1]}"), (5, f"{long[2]}\n{long[3]}\n{long[0]}"), (None, f"{long[4]}\n{long[4]}"), (7, long[5]),
            (7, long[5]), (None, None)]
    cleaned = [tuple(r) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    # The line that both texts under key 5 hold stays in one of them; which one depends on their hashes.
    assert sorted(line for key, text in cleaned if key == 5 for line in text.split("\n")) == sorted(long[:4])
    assert sorted(map(repr, (r for r in cleaned if r[0] != 5))) == sorted(map(repr, [(None, long[4]), (7, long[5]), (7, long[5]), (None, None)]))


def test_all_repeats_and_links_by_brute_force(spark):
    draw, texts = random.Random(11), []
    stock = [prose(i, 8) for i in range(30, 38)]
    for _ in range(40):
        lines = []
        for _ in range(draw.randint(1, 5)):
            line = list(draw.choice(stock))
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                line[draw.randrange(len(line))] = draw.choice(["", "x", "yz"])
            lines.append("".join(line))
        texts.append(lines)
    places = {}
    for i, lines in enumerate(texts):
        for n, line in enumerate(lines):
            places.setdefault(line, (i, n))
    near = {a: [b for b in places if a != b and edit_distance(a, b) <= 2] for a in places}
    expected = {}
    for i, lines in enumerate(texts):
        likes = [min(places[x] for x in [line, *near[line]]) for line in lines]
        expected[i] = ([(n, *like) for n, like in enumerate(likes) if like != (i, n)], sum(len(near[line]) for line in lines))
    frame = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    found = {r.row.doc_id: ([tuple(x) for x in r.repeats or []], r.n_links or 0) for r in line_dedup.rows_with_repeats(frame).collect()}
    assert found == expected


def test_short_lines_repeat_equal_ones(spark):
    rows = [(1, "First\n\nAll rights reserved."), (2, "Second\n\nAll rights reserved."), (3, "All rights reserved!\nok\nok")]
    cleaned = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in cleaned.collect()} == {rows[0], (2, "Second\n"), (3, "All rights reserved!\nok")}


def test_language_evidence(spark, nothing):
    sample = {"en": "the ship was here and then the others went there with them", "de": "der und die nicht schön ist auch über das schiff"}
    rows = [(i, " ".join(random.Random(i).choices(sample[lang].split(), k=30)), lang, "h", None, None, 0)
            for i, lang in enumerate(["en", "de"] * 30)]
    table = language_id.learn_trigrams(spark.createDataFrame(rows, SCHEMA).selectExpr("text", "lang language"), ("en", "de"))
    odd = [(100, "the others went there", "de", "h"), (101, None, "en", "h"), (102, "?!", None, None), (103, "a", "de", None)]
    frame = spark.createDataFrame(odd, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in language_id.identify_language(
        frame, declared="lang", host="source", languages=("en", "de"), table=table).collect()}
    assert found[100].language == "en" and found[103].language == "de"
    assert [found[i].accepted for i in (101, 102)] == [False, False] and found[101].language is None
    assert language_id.identify_language(nothing, declared="lang", host="source").count() == 0


def test_each_source_of_evidence_decides_where_the_others_are_silent(spark):
    sample = {"en": "the old bridge over the river stays closed because the council found cracks in its piers",
              "de": "die alte brücke über den fluss bleibt gesperrt weil die stadt risse in ihren pfeilern fand"}
    page = '<!DOCTYPE html><html class="x" lang="{}"><style>p {{}}</style><!-- > --><p>{}&nbsp;<script>the("</p>")</script>'
    texts = {lang: [" ".join(random.Random(i).choices(words.split(), k=40)) for i in range(60 if lang == "en" else 30)] for lang, words in sample.items()}
    rows = [(f"https://{host}/{i}", page.format(lang, text)) for lang, host in (("en", "www.site.example"), ("de", "seite.test:80"))
            for i, text in enumerate(texts[lang])]
    # A text of one letter speaks for no language.
    odd = {"text": ("https://new.invalid/", page.format("", texts["de"][0])), "declared": ("https://new.invalid/", page.format("DE-at", "a")),
           "host": ("http://me@SEITE.test?x", "<p>a"), "suffix": ("https://other.test/", "a"), "none": ("no address", None), "null": (None, "a")}
    frame = spark.createDataFrame([*rows, *odd.values()], "url string, html string")
    evidence = language_id.page_evidence(frame)
    told = {(r.url, r.html): r for r in evidence.collect()}
    assert [(told[odd[k]].declared, told[odd[k]].host, told[odd[k]].suffix) for k in ("declared", "host", "none")] == [
        ("DE-at", "new.invalid", "invalid"), (None, "seite.test", "test"), (None, None, None)]
    assert told[rows[0]].text.split() == texts["en"][0].split()

    def german(**columns):
        found = language_id.identify_language(evidence, languages=("de", "en"), table=table, **columns).collect()
        chosen = {(r.url, r.html): r.language for r in found}
        return {k for k, row in odd.items() if chosen[row] == "de"}

    table = language_id.learn_trigrams(evidence.selectExpr("text", "lower(substr(declared, 1, 2)) language"), ("de", "en"))
    every = {"declared": "declared", "host": "host", "suffix": "suffix"}
    assert german(**every) == {"text", "declared", "host", "suffix"}
    for kind in every:
        fewer = german(**{k: column for k, column in every.items() if k != kind})
        # A host without prior of its own still has its suffix's.
        assert fewer == {"text", "declared", "host", "suffix"} - ({kind} if kind != "host" else set())
    assert german(declared="declared") == {"text", "declared"}


def test_languages_are_those_declared(spark):
    sample = {"it": "il vecchio ponte sul fiume resta chiuso perché il comune ha trovato delle crepe nei piloni",
              "en": "the old bridge over the river stays closed because the council found cracks in its piers"}
    rows = [(i, " ".join(random.Random(i).choices(sample[lang[:2].lower()].split(), k=40)), lang)
            for i, lang in enumerate(["it", "en", "IT", "en-GB"] * 10)]
    frame = spark.createDataFrame([*rows, (100, sample["it"], None), (101, sample["en"], "xx")],
                                  "doc_id long, text string, lang string")
    found = {r.doc_id: (r.language, r.accepted) for r in language_id.identify_language(frame, declared="lang").collect()}
    assert found == {i: (lang[:2].lower(), True) for i, _, lang in rows} | {100: ("it", True), 101: ("en", True)}


def test_text_in_other_languages_is_rejected(spark, sf001):
    # Made-up Italian, Polish and Russian paragraphs, and keys struck at random.
    odd = ["Il vecchio ponte sul fiume è stato chiuso la settimana scorsa perché il comune ha trovato delle crepe in due "
           "piloni. Gli abitanti devono ora guidare venti minuti in più per raggiungere l'ospedale e le scuole della valle.",
           "Stary most nad rzeką został zamknięty w zeszłym tygodniu, ponieważ miasto znalazło pęknięcia w filarach.",
           "Старый мост через реку был закрыт на прошлой неделе, потому что город нашёл трещины в двух опорах.",
           "asdkjh qwelkj zxcmnb poiqwe lkjasd mnbzxc qpwoei alskdj zmxncb hgjfkd trueiw vbcnxm"]
    known = read_table(spark, sf001, "documents").where(F.length("text") >= 40).select("text", "lang")
    frame = known.unionByName(spark.createDataFrame([(t, lang) for t in odd for lang in (None, "es")], "text string, lang string"))
    rows = language_id.identify_language(frame, declared="lang").collect()
    assert [r for r in rows if r.text in odd and (r.language or r.accepted)] == []
    assert sum(r.accepted and r.language == r.lang for r in rows) > 0.99 * (len(rows) - 2 * len(odd))


def test_maximal_segments_against_definition():
    def by_definition(scores, a, b):
        spans = [(sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        if not spans or max(spans)[0] <= 1e-12:
            return []
        best, _, i, j = max(spans)
        return by_definition(scores, a, i) + [(i, j - 1, round(best, 6))] + by_definition(scores, j, b)

    rng = random.Random(3)
    for _ in range(50):
        scores = [rng.choice([-0.1, -0.1, -0.1, -0.1, rng.random()]) for _ in range(20)]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_segments(places, [scores[i] for i in places], 0.1)
        assert [(a, b, round(s, 6)) for a, b, s in found] == by_definition(scores, 0, len(scores))


def test_segments_take_time_in_proportion():
    places = list(range(0, 4_000_000, 20))
    started = time.perf_counter()
    # Every word is an island, and each starts lower than those before it.
    assert len(toxicity.maximal_segments(places, [1.0] * len(places), 0.1)) == len(places)
    assert time.perf_counter() - started < 20


def test_toxicity_on_held_out_rows(spark, nothing):
    # Made-up texts: every third one has insults.
    rows = [(i, prose(i, 40) + (" you idiot and idiots you scum" if i % 3 == 0 else "")) for i in range(240)]
    frame = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, labels).collect()}
    assert len(scores) == 242 and max(scores[900], scores[901]) < 0.5
    assert min(scores[i] for i in range(162, 240, 3)) > max(scores[i] for i in range(160, 240) if i % 3)
    assert toxicity.score_toxicity(nothing, labels).count() == 0


def test_freed_memory_of_a_worker_returns_to_the_system():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [b"x" * 100_000 for _ in range(2000)]
    # The last block stays, so the memory below it is not at the heap's end.
    del blocks[:-1]
    held = resident()
    language_id.return_memory()
    assert held - resident() > 100_000_000
    assert len(blocks) == 1
