"""Parsing and cleaning of access-log topic records.

Every record is classified once: its line is decoded, split and checked, and a
``reject_reason`` names the first failed check. Nothing raises on a bad line, so
one malformed record never fails a batch; rejects go to their own table, and a
strict mode can refuse a batch that has any.

Redelivered copies share (topic, partition, offset) and are exact copies, so
parsing them gives identical rows. The operators parse first and drop copies
last, on the few columns they keep, which keeps the de-duplicating shuffle narrow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from streamtally.functions import access_log as alf
from streamtally.functions.text import decode_utf8
from streamtally.sources.topics import RECORD_KEY

# Reject reasons, in the order the checks run.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
NO_PATH = "no_path"
BAD_STATUS = "bad_status"
BAD_TIME = "bad_time"
BAD_COURSE_ID = "bad_course_id"

PARSED_COLUMNS = ["ip", "time", "path", "status_code", "referer"]


def with_course_id(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``course_id``: the number of a '/class...' page, 0 for other pages, null if malformed."""
    return df.withColumn("course_id", alf.course_id(F.col(path_col)))


def with_referer_host(df: DataFrame, referer_col: str = "referer") -> DataFrame:
    """Add ``host``: the referring host, '' when there is none."""
    return df.withColumn("host", alf.referer_host(F.col(referer_col)))


def with_row_key(df: DataFrame, *parts: str, name: str = "row_key") -> DataFrame:
    """Add a counter key joining the given columns with '_' (numbers in decimal)."""
    return df.withColumn(name, F.concat_ws("_", *[F.col(p).cast("string") for p in parts]))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), redelivered copies dropped."""
    return records.dropDuplicates(RECORD_KEY)


def record_lines(records: DataFrame) -> DataFrame:
    """Each record's value as text: UTF-8 with U+FFFD for invalid bytes, untrimmed."""
    return records.withColumn("line", decode_utf8(F.col("value")))


def classify(records: DataFrame) -> DataFrame:
    """Decode, split and check every record line, without dropping any row.

    Adds ``line``, the parsed fields, ``course_id`` and ``reject_reason`` (null for
    a clean line). ``time`` is the compact ``yyyyMMddHHmmss`` form.
    """
    fields = F.col("_fields")
    raw_time = F.get(fields, 1)
    status_raw = F.get(fields, 3)
    df = (record_lines(records)
          .withColumn("_fields", alf.log_fields(F.col("line")))
          .withColumn("path", alf.request_path(F.get(fields, 2)))
          .withColumn("status_code", alf.status_code(status_raw))
          .withColumn("_time_ok", alf.valid_log_time(raw_time)))
    df = with_course_id(df)
    reason = (F.when(F.col("line").isNull(), F.lit(NULL_VALUE))
              .when(F.size(fields) < 5, F.lit(TOO_FEW_FIELDS))
              .when(F.col("path").isNull(), F.lit(NO_PATH))
              .when(F.col("status_code").isNull(), F.lit(BAD_STATUS))
              .when(~F.col("_time_ok"), F.lit(BAD_TIME))
              .when(F.col("course_id").isNull(), F.lit(BAD_COURSE_ID)))
    return (df.withColumn("reject_reason", reason)
            .withColumn("ip", F.get(fields, 0))
            .withColumn("time", F.when(F.col("_time_ok"), alf.compact_time(raw_time)))
            .withColumn("referer", F.get(fields, 4))
            .drop("_fields", "_time_ok"))


def is_parsed() -> Column:
    """True for lines that parse, whatever their course id."""
    reason = F.col("reject_reason")
    return reason.isNull() | (reason == BAD_COURSE_ID)


def is_click(classified: DataFrame) -> Column:
    """True for clean course-page clicks: parsed, course id neither null nor 0."""
    return classified["reject_reason"].isNull() & (classified["course_id"] != 0)


def only(rows: DataFrame, columns: list[str], keep: Column) -> DataFrame:
    """The columns of the rows for which ``keep`` holds, evaluated once per row.

    The parsed columns pass through ``inline`` with the flag, and the filter stands on
    its output. A plain filter would be pushed into the parse, where Catalyst would
    repeat the whole decode-and-split chain for every column the filter uses.
    """
    parsed = F.struct(*[F.col(c) for c in columns], keep.alias("_keep"))
    return rows.select(F.inline(F.array(parsed))).where(F.col("_keep")).drop("_keep")


def keep_distinct(classified: DataFrame, columns: list[str], keep: Column, order: WindowSpec | None = None) -> DataFrame:
    """Distinct records (by topic, partition and offset) for which ``keep`` holds.

    Copies are exact, so grouping on the key and the kept columns drops them in a
    hash aggregate; only rows to be kept are shuffled for it. A caller that needs the rows
    in a window anyway gives its ``order``, which must cover the key and all kept columns:
    copies are then neighbours in it, and one shuffle and sort serve both steps.
    """
    rows = only(classified, [*RECORD_KEY, *columns], keep)
    if order is None:
        return rows.dropDuplicates()
    copy = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in rows.columns])
    return rows.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")


def parse_access_log(records: DataFrame) -> DataFrame:
    """Well-formed lines split into client, compact time, path, status and referer.

    Non-course pages are kept; so are lines whose course id is malformed, which
    ``access_log_rejects`` also lists as rejects.
    """
    return keep_distinct(classify(records), PARSED_COLUMNS, is_parsed())


def access_log_rejects(records: DataFrame, strict: bool = False) -> DataFrame:
    """Records whose line does not parse or whose course id is malformed, with a reason.

    With ``strict=True`` any reject raises instead.
    """
    classified = classify(records).withColumnRenamed("reject_reason", "reason")
    rejects = keep_distinct(classified, ["line", "reason"], F.col("reason").isNotNull())
    if strict:
        first = rejects.limit(1).collect()
        if first:
            raise ValueError(f"malformed access-log record: {first[0].asDict()}")
    return rejects


def normalize_time(records: DataFrame) -> DataFrame:
    """Compact time key and epoch milliseconds (log time read as UTC) of each parsed line."""
    parsed = keep_distinct(classify(records), ["time"], is_parsed())
    return parsed.withColumn("epoch_ms", alf.epoch_millis(F.col("time")))


def course_ids(records: DataFrame) -> DataFrame:
    """Course id of each parsed line: a number, 0 for other pages, null if malformed."""
    return keep_distinct(classify(records), ["path", "course_id"], is_parsed())


def with_click_keys(classified: DataFrame) -> DataFrame:
    """Add ``day`` (log day yyyyMMdd) and ``host`` (referring host, '' if none)."""
    return with_referer_host(classified.withColumn("day", F.substring("time", 1, 8)))


def course_clicks(records: DataFrame) -> DataFrame:
    """Clean course-page clicks, one per distinct record; any status counts."""
    classified = classify(records)
    return keep_distinct(classified, ["ip", "time", "course_id", "status_code", "referer"],
                         is_click(classified))


def referer_hosts(records: DataFrame) -> DataFrame:
    """Each click's referer and referring host ('' when there is none)."""
    classified = with_click_keys(classify(records))
    return keep_distinct(classified, ["referer", "host"], is_click(classified))


def referred_clicks(records: DataFrame) -> DataFrame:
    """Clicks that came with a non-empty referring host, with their log day."""
    classified = with_click_keys(classify(records))
    return keep_distinct(classified, ["day", "course_id", "host"],
                         is_click(classified) & (F.col("host") != ""))


def click_keys(records: DataFrame) -> DataFrame:
    """The narrow form of clicks that the counters need: arrival time, day, host and course.

    Copies are dropped after the projection, so the de-duplicating shuffle moves
    only these few columns.
    """
    classified = with_click_keys(classify(records))
    return keep_distinct(classified, ["timestamp", "day", "host", "course_id"], is_click(classified))
