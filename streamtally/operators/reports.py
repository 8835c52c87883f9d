"""Reports over the course clicks of the access log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators import access_log as al

# Names under which search pages carry the words that were searched for.
SEARCH_NAMES = ("wd", "query", "q", "p", "kw")


def day_completeness(records: DataFrame) -> DataFrame:
    """Per log day and days of delay: clicks that arrived then, all up to then, and their share of the day.

    The delay runs from the log day to the UTC day on which the record was appended; it is
    negative where the log clock ran ahead over midnight.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    counts = (al.click_keys(records)
              .groupBy("day", F.date_diff(arrived, F.to_date("day", "yyyyMMdd")).alias("days_late"))
              .agg(F.count("*").alias("arrived")))
    day = Window.partitionBy("day")
    so_far = F.sum("arrived").over(day.orderBy("days_late"))
    return counts.select("day", "days_late", "arrived", so_far.alias("arrived_so_far"),
                         (so_far / F.sum("arrived").over(day)).alias("share"))


def daily_course_report(records: DataFrame) -> DataFrame:
    """Each course's day: clicks, visitors, failed and referred clicks, rank of the day, and clicks the day before.

    Clicks are counted per visitor first, so the distinct visitors of a very busy course are
    spread over all tasks and still exact.
    """
    classified = al.with_click_keys(al.classify(records))
    clicks = al.keep_distinct(classified, ["day", "course_id", "ip", "status_code", "host"], al.is_click(classified))
    visitors = clicks.groupBy("day", "course_id", "ip").agg(
        F.count("*").alias("clicks"), F.count_if(F.col("status_code") >= 400).alias("failed"),
        F.count_if(F.col("host") != "").alias("referred"))
    days = visitors.groupBy("day", "course_id").agg(
        F.sum("clicks").alias("clicks"), F.count("*").alias("visitors"), F.sum("failed").alias("failed"),
        F.sum("referred").alias("referred")).withColumn("date", F.to_date("day", "yyyyMMdd"))
    course = Window.partitionBy("course_id").orderBy("date")
    day_before = F.lag("date").over(course) == F.date_sub("date", 1)
    return days.select(
        "day", "course_id", "clicks", "visitors", "failed", "referred",
        F.rank().over(Window.partitionBy("day").orderBy(F.desc("clicks"))).alias("day_rank"),
        F.when(day_before, F.lag("clicks").over(course)).otherwise(0).alias("previous_clicks"))


def course_click_alerts(records: DataFrame, factor: float = 3, floor: int = 5) -> DataFrame:
    """Days on which a course's clicks left the range of its own seven days before.

    ``usual`` is the median of those days and ``spread`` the median distance from it; a day
    stands out if its clicks differ from ``usual`` by ``floor`` or more and by more than
    ``factor`` times ``spread``. Days without a click count as 0, from the first day with a
    click on any course to the last. One row per course holds its days, so their number,
    and not that of the clicks, bounds its size.
    """
    days = al.click_keys(records).groupBy("course_id", F.unix_date(F.to_date("day", "yyyyMMdd")).alias("date")).agg(
        F.count("*").alias("clicks"))
    courses = days.groupBy("course_id").agg(F.map_from_entries(F.collect_list(F.struct("date", "clicks"))).alias("by_day"))
    period = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("last - first >= 7")

    def middle(values: Column) -> Column:
        return F.get(F.array_sort(values), 3)

    def clicks_on(date: Column) -> Column:
        return F.coalesce(F.col("by_day")[date], F.lit(0))

    judged = (courses.join(F.broadcast(period), F.lit(True))
              .withColumn("date", F.explode(F.sequence(F.col("first") + 7, F.col("last"))))
              .select("course_id", "date", clicks_on(F.col("date")).alias("clicks"),
                      F.transform(F.sequence(F.col("date") - 7, F.col("date") - 1), clicks_on).alias("week"))
              .withColumn("usual", middle(F.col("week")))
              .withColumn("spread", middle(F.transform("week", lambda clicks: F.abs(clicks - F.col("usual"))))))
    change = F.abs(F.col("clicks") - F.col("usual"))
    return judged.where((change >= floor) & (change > factor * F.col("spread"))).select(
        F.date_format(F.date_from_unix_date("date"), "yyyyMMdd").alias("day"), "course_id", "clicks", "usual", "spread")


def search_term_clicks(records: DataFrame, names: Sequence[str] = SEARCH_NAMES) -> DataFrame:
    """Clicks and referring hosts per course and search term, terms kept as they stand in the referer.

    The term is the first value that is not empty under one of ``names`` in the part after the first "?".
    """
    query = F.regexp_extract("referer", r"^[^?]*\?([\s\S]*)", 1)
    pairs = F.transform(F.split(query, "&"), lambda piece: F.struct(
        F.substring_index(piece, "=", 1).alias("name"), F.regexp_extract(piece, r"^[^=]*=([\s\S]*)", 1).alias("value")))
    terms = F.filter(pairs, lambda pair: pair["name"].isin(*names) & (pair["value"] != ""))
    classified = al.with_click_keys(al.classify(records)).withColumn("term", F.get(terms, 0)["value"])
    clicks = al.keep_distinct(classified, ["course_id", "host", "term"],
                              al.is_click(classified) & (F.col("host") != "") & F.col("term").isNotNull())
    hosts = clicks.groupBy("course_id", "term", "host").agg(F.count("*").alias("clicks"))
    return hosts.groupBy("course_id", "term").agg(F.sum("clicks").alias("clicks"), F.count("*").alias("hosts"))
