"""Tokenizing, field splitting, trimming and decoding rules."""

import pytest
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, split_fields, strip_control, word_tokens


@pytest.mark.parametrize("line, tokens", [
    ("a b a", ["a", "b", "a"]),
    (" a  b  ", ["", "a", "", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb A", ["a\tb", "A"]),
    ("x　", ["x　"]),
    ("it's  ", ["it's"]),
    ("\r", ["\r"]),
])
def test_word_tokens(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "v string").select(word_tokens(F.col("v")).alias("t")).first().t
    assert got == tokens


@pytest.mark.parametrize("line, fields", [
    ("20190608,zs", ["20190608", "zs"]),
    ("20190608,ls,extra", ["20190608", "ls", "extra"]),
    ("20190608,,x", ["20190608", "", "x"]),
    ("20190608,", ["20190608"]),
    ("20190608", ["20190608"]),
    (",zs", ["", "zs"]),
    ("", [""]),
])
def test_split_fields_drops_trailing_empty_fields(spark, line, fields):
    got = spark.createDataFrame([(line,)], "v string").select(split_fields(F.col("v"), ",").alias("f")).first().f
    assert got == fields


def test_strip_control_keeps_wide_spaces(spark):
    text = "\x00\t  value : 7\r\n"
    df = spark.createDataFrame([(text,), (" x　",), ("",), (" \t ",)], "v string")
    got = [r.s for r in df.select(strip_control(F.col("v")).alias("s")).collect()]
    assert got == ["value : 7", " x　", "", ""]


@pytest.mark.parametrize("raw", [b"value : \xc3( bad", b"\xff\xfeab", b"a\xe4\xb8(b", b"\x80\x80x", b"ok \xe4\xb8\xad"])
def test_decode_replaces_each_invalid_sequence(spark, raw):
    # Invalid UTF-8 bytes made up for the test.
    got = spark.createDataFrame([(raw,)], "b binary").select(decode_utf8(F.col("b")).alias("s")).first().s
    assert got == raw.decode("utf-8", "replace")
