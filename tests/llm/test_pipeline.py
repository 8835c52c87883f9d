"""Stages of the corpus pipeline on documents with null and repeated ids."""

import random

import corpus_pipeline

WORDS = [a + b for a in ("stone", "river", "light", "boat") for b in ("s", "side", "ward", "less", "ful", "man")]


def test_null_and_repeated_ids(spark, scratch):
    texts = [" ".join(random.Random(i).choices(WORDS, k=120)) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts[:57])] + [(None, texts[57]), (None, texts[58]), (5, texts[5]), (5, "short")]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'en' lang", "'s' source", "length(text) n_chars").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    sound = [(r.doc_id, r.text) for r in corpus_pipeline.sound_quality(spark, docs, scratch).collect()]
    assert (5, "short") not in sound and sound.count((5, texts[5])) == 2
    assert {(None, texts[57]), (None, texts[58])} <= set(sound)
    single = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, scratch).collect()]
    assert single.count((5, texts[5])) == 1 and {(None, texts[57]), (None, texts[58])} <= set(single)
