"""Visits, click reports and repeated files on small made-up rows."""

import datetime as dt
import random

from streamtally.operators import collectors, landed_files, reports, visits

UTC = dt.timezone.utc


def records(spark, clicks):
    """Log records from (ip, time, course, status, referer, arrival); all made up for the test."""
    rows = [("t", i % 2, i, f'{ip}\t{time}\t"GET /class/{course}.html HTTP/1.1"\t{status}\t{referer}'.encode(),
             dt.datetime.fromisoformat(arrival).replace(tzinfo=UTC))
            for i, (ip, time, course, status, referer, arrival) in enumerate(clicks)]
    # Every record is delivered twice.
    return spark.createDataFrame(rows * 2, "topic string, partition int, offset long, value binary, timestamp timestamp")


def click(time, ip="a", course=7, status=200, referer="-", arrival="2026-05-02 00:00:00"):
    return ip, time, course, status, referer, arrival


def test_visits_cross_hours_and_midnight_and_end_at_pauses(spark):
    log = records(spark, [
        click("2026-05-01 23:59:50", course=2, referer="http://x.y/z"), click("2026-05-01 23:59:50", course=1),
        click("2026-05-02 00:29:49", course=2), click("2026-05-02 00:59:49", course=3), click("2026-05-02 01:00:10", course=2),
        click("2026-05-02 01:20:00", ip="a "), click("2026-05-02 01:05:00", course=2)])
    found = {(r.ip, r.visit_start.strftime("%d %H:%M:%S"), r.visit_end.strftime("%d %H:%M:%S"), r.clicks, r.courses,
              r.entry_course_id, r.entry_host) for r in visits.client_visits(log).collect()}
    # Of the two clicks in the first second, the one with the smaller partition and offset comes first.
    assert found == {("a", "01 23:59:50", "02 00:29:49", 3, 2, 2, "x.y"), ("a", "02 00:59:49", "02 01:05:00", 3, 2, 3, ""),
                     ("a ", "02 01:20:00", "02 01:20:00", 1, 1, 7, "")}
    assert visits.client_visits(log, gap_seconds=4 * 3600).count() == 2
    assert visits.client_visits(log.limit(0)).count() == 0


def expected_visits(clicks, gap=1800):
    """Visits of (ip, time, course, host) clicks, one client after the other; ties go by place in the list's partitions."""
    found = []
    placed = sorted((ip, dt.datetime.fromisoformat(time), i % 2, i, course, host) for i, (ip, time, course, host) in enumerate(clicks))
    for n, (ip, at, _, _, course, host) in enumerate(placed):
        if n == 0 or placed[n - 1][0] != ip or (at - placed[n - 1][1]).total_seconds() >= gap:
            found.append([ip, at, at, 0, set(), course, host])
        found[-1][2], found[-1][3] = at, found[-1][3] + 1
        found[-1][4].add(course)
    return sorted((ip, first, last, n, len(courses), course, host) for ip, first, last, n, courses, course, host in found)


def test_visits_of_busy_and_rare_clients(spark):
    draw = random.Random(7)
    start = dt.datetime(2026, 5, 1, 22)
    # Made up for the test: one client never rests, others come now and then, and many clicks share a second.
    clicks = [(ip, str(start + dt.timedelta(seconds=draw.randrange(0, 8 * 3600, step))), draw.randrange(1, 6), draw.choice(["", "h", "g"]))
              for ip, count, step in (("busy", 300, 60), ("b", 40, 1), ("c", 15, 600), ("", 5, 1)) for _ in range(count)]
    log = records(spark, [click(time, ip=ip, course=course, referer=f"http://{host}/x" if host else "-")
                          for ip, time, course, host in clicks])
    for gap in (1800, 60, 3 * 3600):
        assert sorted(tuple(r) for r in visits.client_visits(log, gap).collect()) == expected_visits(clicks, gap)


def test_visits_leave_out_lines_that_are_no_clicks(spark):
    good = records(spark, [click("2026-05-01 10:00:00")])
    # Made up for the test: no line, an empty one, a day that does not exist and a page that is no course.
    odd = [None, b"", b'a\t2026-02-30 10:00:00\t"GET /class/7.html HTTP/1.1"\t200\t-', b'a\t2026-05-01 10:10:00\t"GET /home HTTP/1.1"\t200\t-']
    log = good.union(spark.createDataFrame([("t", 0, 10 + i, value, None) for i, value in enumerate(odd)], good.schema))
    assert [(r.ip, r.clicks, r.courses) for r in visits.client_visits(log).collect()] == [("a", 1, 1)]


def test_visits_parse_the_log_once(spark):
    found = visits.client_visits(records(spark, [click("2026-05-01 10:50:00"), click("2026-05-01 11:10:00")]))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan ExistingRDD") == 1
    assert plan.count("ReusedExchange") == 1


def test_completeness_counts_early_and_late_arrivals(spark):
    log = records(spark, [click("2026-05-02 00:01:00", arrival="2026-05-01 23:59:00"), click("2026-05-02 09:00:00"),
                          click("2026-05-02 09:00:00", arrival="2026-05-05 23:00:00"), click("2026-05-03 09:00:00")])
    found = sorted(tuple(r) for r in reports.day_completeness(log).collect())
    assert found == [("20260502", -1, 1, 1, 1 / 3), ("20260502", 0, 1, 2, 2 / 3), ("20260502", 3, 1, 3, 1.0),
                     ("20260503", -1, 1, 1, 1.0)]


def test_course_report_ranks_ties_and_skips_missing_days(spark):
    log = records(spark, [
        click("2026-04-30 10:00:00"), click("2026-05-01 10:00:00"), click("2026-05-01 10:00:00", status=404),
        click("2026-05-01 11:00:00", ip="b", course=8, referer="http://h/x"), click("2026-05-01 11:00:00", ip="c", course=8),
        click("2026-05-01 11:00:00", course=9), click("2026-05-03 10:00:00")])
    found = sorted(tuple(r) for r in reports.daily_course_report(log).collect())
    assert found == [("20260430", 7, 1, 1, 0, 0, 1, 0), ("20260501", 7, 2, 1, 1, 0, 1, 1), ("20260501", 8, 2, 2, 0, 1, 1, 0),
                     ("20260501", 9, 1, 1, 0, 0, 3, 0), ("20260503", 7, 1, 1, 0, 0, 1, 0)]


def test_search_terms_take_the_first_full_value(spark):
    queries = ["?q=&q=spark sql&wd=other", "?Q=no&p=a=b?c", "?x=1&kw=%20&q=z", "?wd", "?", "", "?q=spark sql"]
    log = records(spark, [click("2026-05-01 10:00:00", referer=f"http://h{i}/s{q}") for i, q in enumerate(queries)]
                  + [click("2026-05-01 10:00:00", referer="?q=nowhere")])
    found = {tuple(r) for r in reports.search_term_clicks(log).collect()}
    assert found == {(7, "spark sql", 2, 2), (7, "a=b?c", 1, 1), (7, "%20", 1, 1)}


def test_repeated_files_hold_the_same_lines_equally_often(spark):
    files = {"b": ["x", "y"], "a": ["x", "y"], "longer": ["x", "y", "z"], "turned": ["y", "x"], "c": ["x", "y"], "empty": [""],
             "also": [""], "case": ["X", "y"]}
    rows, line_id = [], 0
    for name, lines in files.items():
        for number, value in enumerate(lines, 1):
            line_id += 1
            rows.append((line_id, name, number, value))
    # A line that a file holds twice under one number.
    rows += [(50, "twice", 1, "x"), (51, "twice", 1, "x"), (52, "mixed", 1, "x"), (53, "mixed", 1, "w")]
    found = {tuple(r) for r in landed_files.repeated_files(
        spark.createDataFrame(rows[::-1], "line_id long, file_name string, line_no int, value string")).collect()}
    assert found == {("a", "b", 2), ("c", "b", 2), ("also", "empty", 1)}


def test_alerts_on_jumps_and_on_days_without_clicks(spark):
    per_day = {1: [6] * 7 + [6, 11, 0], 2: [0] * 7 + [4, 5, 0], 3: [2, 9, 2, 9, 2, 9, 2] + [23, 24, 9]}
    log = records(spark, [click(f"2026-04-{21 + day} 10:00:00", ip=f"{n}", course=course)
                          for course, days in per_day.items() for day, clicks in enumerate(days) for n in range(clicks)])
    found = {tuple(r) for r in reports.course_click_alerts(log).collect()}
    # Course 3 usually has 2 clicks, and half of its days differ from that by 0; later its days spread by 7.
    assert found == {("20260429", 1, 11, 6, 0), ("20260430", 1, 0, 6, 0), ("20260429", 2, 5, 0, 0), ("20260428", 3, 23, 2, 0)}
    assert reports.course_click_alerts(log.limit(0)).count() == 0


def test_outages_tell_broken_collectors_from_quiet_sites(spark):
    minutes = {"a": [0, 5, 30, 60], "b": [0, 10, 19, 29, 31, 39, 48, 57, 66, 75], "late": [12], "far": [0, 99_999_999]}
    events = [({"host": host, "timestamp": str(60_000 * m)},) for host, times in minutes.items() for m in times]
    events += [({"host": "a", "timestamp": value},) for value in ("600000 ", "", "-1", "123456789012345", "600000\n")]
    events += [({"Host": "a", "timestamp": "600000"},), ({"host": None, "timestamp": "600000"},), ({},), (None,)]
    frame = spark.createDataFrame(events * 2, "headers map<string,string>")

    def minute(time):
        return time and round(time.replace(tzinfo=UTC).timestamp() / 60)

    found = {(r.host, minute(r.silent_from), minute(r.silent_to), r.others) for r in collectors.collector_outages(frame).collect()}
    times = {host: sorted(set(t)) for host, t in minutes.items()}
    expected = set()
    for host, own in times.items():
        for since, until in zip(own, [*own[1:], None]):
            if (99_999_999 if until is None else until) - since >= 10:
                others = sum(any(since < t and (until is None or t < until) for t in seen) for name, seen in times.items() if name != host)
                expected.add((host, since, until, others))
    assert found == expected and ("a", 5, 30, 2) in found
    assert collectors.collector_outages(frame.limit(0)).count() == 0
