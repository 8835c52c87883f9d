"""Parsing, course ids, referer hosts, rejects and click counts on hand-made lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtally.functions import access_log as alf
from streamtally.operators import access_log as al
from streamtally.operators import clicks as ck
from streamtally.sources.topics import RECORD_SCHEMA

T0 = dt.datetime(2026, 5, 1, 0, 0, 1)

# Access-log lines made up for the test.
GOLDEN = [
    '10.0.0.1\t2019-06-10 16:23:01\t"GET /class/112.html HTTP/1.1"\t200\thttps://www.baidu.com/s?wd=big data 课程',
    '10.0.0.2\t2019-06-10 23:59:59\t"GET /class/112.html HTTP/1.1"\t404\t-',
    '10.0.0.3\t2019-06-10 08:00:00\t"GET /learn/7 HTTP/1.1"\t200\thttp://cn.bing.com/search?q=x',
    '10.0.0.1\t2019-06-11 00:00:00\t"GET /class/112.html HTTP/1.1"\t500\thttps://www.baidu.com/s?wd=y',
    '10.0.0.4\t2019-06-11 09:30:00\t"POST /class/128.html HTTP/1.1"\t200\thttp://cn.bing.com/search?q=z',
    '10.0.0.5\t2019-06-11 09:31:00\t"GET /class/128.html HTTP/1.1"\t200\thttps://www.baidu.com/',
]


def records(spark, lines, copies=()):
    rows = []
    for i, line in enumerate(lines):
        value = line if isinstance(line, (bytes, type(None))) else line.encode("utf-8")
        rows.append(("course-access", 0, i, None, value, T0, 1))
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_golden_day_and_referral_counts(spark):
    recs = records(spark, GOLDEN, copies=(0, 3))
    assert al.course_clicks(recs).count() == 5
    assert as_dict(ck.daily_course_clicks(recs), "row_key", "click_count") == {
        "20190610_112": 2, "20190611_112": 1, "20190611_128": 2}
    assert as_dict(ck.daily_referral_clicks(recs), "row_key", "click_count") == {
        "20190610_www.baidu.com_112": 1, "20190611_www.baidu.com_112": 1, "20190611_cn.bing.com_128": 1}
    assert as_dict(ck.total_referral_clicks(recs), "row_key", "click_count") == {
        "www.baid_www.baidu.com_112": 2, "cn.bing._cn.bing.com_128": 1}


def test_both_counter_tables_in_one_pass(spark):
    recs = records(spark, GOLDEN)
    got = {(r.counter, r.row_key): r.click_count for r in ck.both_counter_tables(recs).collect()}
    assert got == {
        ("course_clickcount", "20190610_112"): 2, ("course_clickcount", "20190611_112"): 1,
        ("course_clickcount", "20190611_128"): 2,
        ("course_search_clickcount", "20190610_www.baidu.com_112"): 1,
        ("course_search_clickcount", "20190611_www.baidu.com_112"): 1,
        ("course_search_clickcount", "20190611_cn.bing.com_128"): 1,
    }


@pytest.mark.parametrize("path, course", [
    ("/class/112.html", 112), ("/class/112.html?a=1", 112), ("/classic/7.html", 7), ("/class/007.html", 7),
    ("/class/9.html/x", 9), ("/class/-5.html", -5), ("/class/+4.htm", 4), ("/class/0.html", 0),
    ("/learn/1044", 0), ("/Class/1.html", 0), ("/class", None), ("/class/112", None), ("/class/1.2.html", None),
    ("/class/112.html?v=1.2", None), ("/class/99999999999.html", None), ("/class/abc.html", None),
    ("/class/ 12.html", None), ("/class//12.html", None), ("/class/12.", 12),
])
def test_course_id(spark, path, course):
    got = spark.createDataFrame([(path,)], "p string").select(alf.course_id(F.col("p")).alias("c")).first().c
    assert got == course


@pytest.mark.parametrize("referer, host", [
    ("-", ""), ("https://www.baidu.com", ""), ("https://www.baidu.com/", ""), ("file:///a/b", ""),
    ("https://www.baidu.com/?q=1", "www.baidu.com"), ("http://h.example:8080/a", "h.example:8080"),
    ("a/b/c", "b"), ("http://t.co/x", "t.co"), ("https://Www.X.example//a", "Www.X.example"),
    ("https://www.alpha.example/s?wd=big data 课程", "www.alpha.example"), ("app://open/course", "open"),
    ("https://a.example///", ""), ("/path/only", "path"),
])
def test_referer_host(spark, referer, host):
    got = spark.createDataFrame([(referer,)], "r string").select(alf.referer_host(F.col("r")).alias("h")).first().h
    assert got == host


BAD_LINES = {
    "too_few_fields": "10.0.0.1\t2019-06-10 16:23:01\t\"GET /class/1.html HTTP/1.1\"\t200",
    "too_few_fields ": "10.0.0.1\t2019-06-10 16:23:01\t\"GET /class/1.html HTTP/1.1\"\t200\t",
    "no_path": "10.0.0.1\t2019-06-10 16:23:01\t\"GET\"\t200\t-",
    "bad_status": "10.0.0.1\t2019-06-10 16:23:01\t\"GET /class/1.html HTTP/1.1\"\t2x0\t-",
    "bad_status ": "10.0.0.1\t2019-06-10 16:23:01\t\"GET /class/1.html HTTP/1.1\"\t 200\t-",
    "bad_time": "10.0.0.1\t2019-02-30 16:23:01\t\"GET /class/1.html HTTP/1.1\"\t200\t-",
    "bad_time ": "10.0.0.1\t2019-06-10T16:23:01\t\"GET /class/1.html HTTP/1.1\"\t200\t-",
    "bad_time  ": "10.0.0.1\t2019-6-10 16:23:01\t\"GET /class/1.html HTTP/1.1\"\t200\t-",
    "bad_time   ": "10.0.0.1\t2019-06-10 16:23:01.5\t\"GET /class/1.html HTTP/1.1\"\t200\t-",
    "bad_course_id": "10.0.0.1\t2019-06-10 16:23:01\t\"GET /class/1.2.html HTTP/1.1\"\t200\t-",
    "null_value": None,
}


def test_rejects_have_reasons_and_add_up(spark):
    lines = GOLDEN + list(BAD_LINES.values()) + [
        "10.0.0.9\t2019-06-10 16:23:01\t\"GET /course/list HTTP/1.1\"\t302\t-\tagent string"]
    recs = records(spark, lines, copies=(7,))
    rejects = al.access_log_rejects(recs)
    got = sorted(r.reason for r in rejects.collect())
    assert got == sorted(k.strip() for k in BAD_LINES)
    row = ck.click_reconciliation(recs).first()
    assert row.records == len(lines) and row.copies == 1
    assert row.clicks + row.non_course + row.rejects == row.records
    assert (row.clicks, row.non_course, row.rejects) == (5, 2, len(BAD_LINES))
    with pytest.raises(ValueError):
        al.access_log_rejects(recs, strict=True)


def test_normalize_time_is_utc_and_keeps_seconds(spark):
    recs = records(spark, GOLDEN[:1])
    row = al.normalize_time(recs).first()
    assert row.time == "20190610162301"
    assert row.epoch_ms == int(dt.datetime(2019, 6, 10, 16, 23, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_click_plan_stays_in_the_jvm(spark, sf001):
    from streamtally.sources.tables import read_table
    plan = ck.daily_course_clicks(read_table(spark, sf001, "log_records"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_scans_read_only_needed_columns(spark, sf001):
    from streamtally.sources.tables import read_table
    plan = _plan(ck.daily_course_clicks(read_table(spark, sf001, "log_records")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "value" in schema and "key:" not in schema and "timestampType" not in schema


def test_both_counter_tables_shuffle_twice(spark, sf001):
    from streamtally.sources.tables import read_table
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ck.both_counter_tables(read_table(spark, sf001, "log_records")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Union" not in plan and "SortAggregate" not in plan


def test_row_key_wrapper(spark):
    df = spark.createDataFrame([("20190610", "www.a.example", 112)], "day string, host string, course_id int")
    assert al.with_row_key(df, "day", "host", "course_id").first().row_key == "20190610_www.a.example_112"
    assert al.with_row_key(df, "day", "course_id").first().row_key == "20190610_112"
