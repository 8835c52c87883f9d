"""Batch jobs over the access-log topic archive (``log_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import access_log as al
from streamtally.operators import clicks as ck
from streamtally.operators import reports
from streamtally.operators import topics as tp
from streamtally.operators import visits
from streamtally.session import new_run_dir
from streamtally.sinks import snapshots
from streamtally.sources.tables import read_table
from streamtally.sources.topics import RECORD_KEY

LOG_TABLE = "log_records"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLE)


def topic_record_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's value as UTF-8 text, untrimmed."""
    return al.record_lines(al.distinct_records(_records(spark, tables_dir))).select(*RECORD_KEY, "line")


def topic_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records, raw deliveries and offset range per topic partition."""
    return tp.delivery_audit(_records(spark, tables_dir))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed access-log lines split into their fields."""
    return al.parse_access_log(_records(spark, tables_dir))


def access_log_rejects(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Quarantine records that cannot be parsed or have a malformed course id, with a reason.

    The rejects are published as a table and read back; with ``strict=True`` any
    reject fails the job instead.
    """
    table = f"{new_run_dir(spark, 'access_log_rejects')}/rejects"
    snapshots.publish(al.access_log_rejects(_records(spark, tables_dir), strict=strict), table)
    return snapshots.read_latest(spark, table)


def normalize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact time key and epoch milliseconds of every parsed line."""
    return al.normalize_time(_records(spark, tables_dir))


def course_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course id of every parsed line."""
    return al.course_ids(_records(spark, tables_dir))


def course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean course-page clicks."""
    return al.course_clicks(_records(spark, tables_dir))


def referer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referring host of every click."""
    return al.referer_hosts(_records(spark, tables_dir))


def referred_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with a non-empty referring host."""
    return al.referred_clicks(_records(spark, tables_dir))


def daily_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per log day and course, keyed yyyyMMdd_course."""
    return ck.daily_course_clicks(_records(spark, tables_dir))


def daily_referral_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referred clicks per log day, host and course, keyed yyyyMMdd_host_course."""
    return ck.daily_referral_clicks(_records(spark, tables_dir))


def total_referral_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referral counts under the host-prefixed key that existing readers use (all days merged)."""
    return ck.total_referral_clicks(_records(spark, tables_dir))


def click_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, copies, clicks, non-course lines and rejects."""
    return ck.click_reconciliation(_records(spark, tables_dir))


def client_visits(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each client's course clicks grouped into visits, cut at pauses of ``gap_seconds``."""
    return visits.client_visits(_records(spark, tables_dir), gap_seconds)


def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each log day's click count was after each later day of arrivals."""
    return reports.day_completeness(_records(spark, tables_dir))


def daily_course_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, visitors, failures, referrals, rank and previous day of each course's day."""
    return reports.daily_course_report(_records(spark, tables_dir))


def search_term_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search terms that brought visitors to each course."""
    return reports.search_term_clicks(_records(spark, tables_dir))


def course_click_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a course's clicks jumped or collapsed against its own past week."""
    return reports.course_click_alerts(_records(spark, tables_dir))
