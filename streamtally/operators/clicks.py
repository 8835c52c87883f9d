"""Click counters of the access log: per day and course, and per referring host.

All counts are keyed aggregations that Spark runs as a partial (map-side) and a
final hash aggregate, so a course that holds a large share of the clicks is
combined inside each task before the shuffle. Grouping happens on typed columns;
the text ``row_key`` is derived afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators import access_log as al

# Counter table names, as the readers of the counters know them.
COURSE_COUNTER = "course_clickcount"
REFERRAL_COUNTER = "course_search_clickcount"

# Length of the arrival interval that the click stream turns into one batch.
CLICK_BATCH_INTERVAL = "30 seconds"


def course_row_key(day, course_id):
    """yyyyMMdd_course, the course counter key."""
    return F.concat_ws("_", day, course_id.cast("string"))


def referral_row_key(day, host, course_id):
    """yyyyMMdd_host_course, the referral counter key as intended."""
    return F.concat_ws("_", day, host, course_id.cast("string"))


def count_course_clicks(keys: DataFrame) -> DataFrame:
    """Clicks per (day, course_id) of narrow click rows, with the counter key."""
    return (keys.groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
            .select(course_row_key(F.col("day"), F.col("course_id")).alias("row_key"),
                    "day", "course_id", "click_count"))


def count_referral_clicks(keys: DataFrame) -> DataFrame:
    """Referred clicks per (day, host, course_id), empty hosts left out."""
    return (keys.where(F.col("host") != "")
            .groupBy("day", "host", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
            .select(referral_row_key(F.col("day"), F.col("host"), F.col("course_id")).alias("row_key"),
                    "day", "host", "course_id", "click_count"))


def daily_course_clicks(records: DataFrame) -> DataFrame:
    """Course clicks per log day and course over all records, keyed yyyyMMdd_course."""
    return count_course_clicks(al.click_keys(records))


def daily_referral_clicks(records: DataFrame) -> DataFrame:
    """Referred course clicks per log day, host and course, keyed yyyyMMdd_host_course."""
    return count_referral_clicks(al.click_keys(records))


def total_referral_clicks(records: DataFrame) -> DataFrame:
    """Referral counts under the host-prefixed key that existing counter readers use.

    That key starts with the first eight characters of the host instead of the
    day, so all days of a host and course merge into one counter. Hosts shorter
    than eight characters are kept whole.
    """
    keys = al.click_keys(records).where(F.col("host") != "")
    return (keys.groupBy("host", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
            .select(F.concat_ws("_", F.substring("host", 1, 8), F.col("host"),
                                F.col("course_id").cast("string")).alias("row_key"),
                    "host", "course_id", "click_count"))


def with_batch_start(keys: DataFrame, interval: str = CLICK_BATCH_INTERVAL) -> DataFrame:
    """Add ``batch_start``: the epoch-aligned arrival interval holding the record timestamp."""
    return keys.withColumn("batch_start", F.window("timestamp", interval).start)


def course_deltas(keys: DataFrame) -> DataFrame:
    """Course counter increments of one batch, per arrival interval, day and course."""
    return (keys.groupBy("batch_start", "day", "course_id").agg(F.count(F.lit(1)).alias("delta"))
            .withColumn("row_key", course_row_key(F.col("day"), F.col("course_id"))))


def referral_deltas(keys: DataFrame) -> DataFrame:
    """Referral counter increments of one batch, per arrival interval, day, host and course."""
    return (keys.where(F.col("host") != "")
            .groupBy("batch_start", "day", "host", "course_id").agg(F.count(F.lit(1)).alias("delta"))
            .withColumn("row_key", referral_row_key(F.col("day"), F.col("host"), F.col("course_id"))))


def batch_counter_deltas(keys: DataFrame) -> DataFrame:
    """Increments of both counter tables from one batch of click keys, in one aggregate.

    Rows: counter, row_key, batch_start, day, host (null for the course table),
    course_id and delta. One grouping-sets aggregate counts both tables.
    """
    agg = keys.groupingSets(
        [["batch_start", "day", "course_id"], ["batch_start", "day", "host", "course_id"]],
        "batch_start", "day", "host", "course_id",
    ).agg(F.count(F.lit(1)).alias("delta"), F.grouping("host").alias("_course_row"))
    course_row = F.col("_course_row") == 1
    return agg.where(course_row | (F.col("host") != "")).select(
        F.when(course_row, F.lit(COURSE_COUNTER)).otherwise(F.lit(REFERRAL_COUNTER)).alias("counter"),
        F.when(course_row, course_row_key(F.col("day"), F.col("course_id")))
        .otherwise(referral_row_key(F.col("day"), F.col("host"), F.col("course_id"))).alias("row_key"),
        "batch_start", "day", F.when(~course_row, F.col("host")).alias("host"), "course_id", "delta")


def click_deltas_by_interval(records: DataFrame) -> DataFrame:
    """Course clicks per 30-second arrival interval, log day and course."""
    return (course_deltas(with_batch_start(al.click_keys(records)))
            .select("batch_start", "day", "course_id", "delta"))


def referral_deltas_by_interval(records: DataFrame) -> DataFrame:
    """Referred clicks per 30-second arrival interval, log day, host and course."""
    return (referral_deltas(with_batch_start(al.click_keys(records)))
            .select("batch_start", "day", "host", "course_id", "delta"))


def click_reconciliation(records: DataFrame) -> DataFrame:
    """Per topic: distinct records and copies, and how they split into clicks,
    non-course lines and rejects. clicks + non_course + rejects = records."""
    classified = al.classify(records)
    outcome = (F.when(al.is_click(classified), F.lit(0))
               .when(classified["reject_reason"].isNull(), F.lit(1))
               .otherwise(F.lit(2)))
    per_record = (classified.select("topic", "partition", "offset", outcome.alias("outcome"))
                  .groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("deliveries"), F.max("outcome").alias("outcome")))
    return per_record.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("deliveries") - 1).cast("bigint").alias("copies"),
        F.count_if(F.col("outcome") == 0).alias("clicks"),
        F.count_if(F.col("outcome") == 1).alias("non_course"),
        F.count_if(F.col("outcome") == 2).alias("rejects"),
    )


def both_counter_tables(records: DataFrame) -> DataFrame:
    """Both counter tables in one pass: (counter, row_key, click_count).

    The clicks are parsed and de-duplicated once; one grouping-sets aggregate then
    counts (day, course) and (day, host, course) together, and one projection
    names each row's table. The log is scanned once and each shuffle runs once.
    """
    keys = al.click_keys(records)
    agg = keys.groupingSets(
        [["day", "course_id"], ["day", "host", "course_id"]], "day", "host", "course_id"
    ).agg(F.count(F.lit(1)).alias("click_count"), F.grouping("host").alias("_course_row"))
    course_row = F.col("_course_row") == 1
    return agg.where(course_row | (F.col("host") != "")).select(
        F.when(course_row, F.lit(COURSE_COUNTER)).otherwise(F.lit(REFERRAL_COUNTER)).alias("counter"),
        F.when(course_row, course_row_key(F.col("day"), F.col("course_id")))
        .otherwise(referral_row_key(F.col("day"), F.col("host"), F.col("course_id"))).alias("row_key"),
        "click_count")
