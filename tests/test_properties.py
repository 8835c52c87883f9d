"""Property tests: the Spark expressions against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions import access_log as alf
from streamtally.functions.text import split_fields, strip_control, word_tokens

ALPHABET = st.sampled_from(list("ab /.,\t\r_-+0123456789:?=%") + ["\u3000", "\u00a0", "\u00e9", "\u0301", "\u8bfe"])
TEXT = st.text(alphabet=ALPHABET, max_size=24)


def java_split(text: str, sep: str) -> list:
    """String.split with a literal one-character separator: trailing empty strings dropped."""
    parts = text.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def tokens(line: str) -> list:
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def course(path: str):
    if not path.startswith("/class"):
        return 0
    pieces = path.split("/")
    if len(pieces) < 3:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)\.[^.]*", pieces[2], flags=re.S)
    if not m:
        return None
    value = int(m.group(1))
    return value if -2 ** 31 <= value < 2 ** 31 else None


def host(referer: str) -> str:
    pieces = java_split(referer.replace("//", "/"), "/")
    return pieces[1] if len(pieces) > 2 else ""


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_tokens_match_plain_python(spark, lines):
    assert spark_values(spark, lines, word_tokens) == [tokens(x) for x in lines]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_fields_match_plain_python(spark, lines):
    got = spark_values(spark, lines, lambda c: split_fields(c, ","))
    # Spark keeps one empty field where String.split gives none (a line of only
    # separators); both are rejected by every "at least N fields" check.
    expected = [java_split(x, ",") or [""] for x in lines]
    assert got == expected


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("/clas0123456789.-+?x")), max_size=20).map(lambda s: "/class" + s)
                | TEXT, min_size=1, max_size=40))
def test_course_id_matches_reference(spark, paths):
    assert spark_values(spark, paths, alf.course_id) == [course(p) for p in paths]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_referer_host_matches_reference(spark, referers):
    assert spark_values(spark, referers, alf.referer_host) == [host(r) for r in referers]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t\r\n\x00ab　 ")), max_size=12), min_size=1, max_size=40))
def test_strip_matches_jvm_trim(spark, texts):
    def jvm_trim(s):
        start, end = 0, len(s)
        while start < end and ord(s[start]) <= 0x20:
            start += 1
        while end > start and ord(s[end - 1]) <= 0x20:
            end -= 1
        return s[start:end]
    assert spark_values(spark, texts, strip_control) == [jvm_trim(t) for t in texts]
