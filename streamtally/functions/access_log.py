"""Column expressions for web access-log lines.

A line has five tab-separated fields: client address, local time
``yyyy-MM-dd HH:mm:ss``, the quoted request, the status code and the referer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.text import is_int_literal, split_fields

# Exact layout of the log time, with hour, minute and second ranges checked.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Third path piece of a course page: signed digits, one dot, a rest without dots.
COURSE_PIECE_PATTERN = r"^([+-]?[0-9]+)[.][^.]*\z"

# Referer with '//' collapsed: piece 0, '/', the host, then at least one more
# non-empty piece.
REFERER_HOST_PATTERN = r"^[^/]*/([^/]*)/+[^/]"


def log_fields(line: Column) -> Column:
    """Tab-separated fields of a line, trailing empty fields dropped."""
    return split_fields(line, "\t")


def request_path(request: Column) -> Column:
    """Second single-space token of the request; null when there is none."""
    return F.get(split_fields(request, " "), 1)


def status_code(raw: Column) -> Column:
    """The status as a 32-bit int; null unless it is signed ASCII digits that fit."""
    return F.when(is_int_literal(raw), raw.try_cast("int"))


def valid_log_time(raw: Column) -> Column:
    """True when raw is a real calendar date-time written exactly yyyy-MM-dd HH:mm:ss."""
    return raw.rlike(TIME_PATTERN) & F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd").isNotNull()


def compact_time(raw: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss rewritten as yyyyMMddHHmmss (seconds kept)."""
    return F.translate(raw, "- :", "")


def epoch_millis(compact: Column) -> Column:
    """Milliseconds since the epoch of a yyyyMMddHHmmss time read as UTC."""

    def part(start: int, length: int) -> Column:
        return F.substring(compact, start, length).cast("int")

    return F.unix_millis(
        F.make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2),
                         F.lit("UTC"))
    )


def course_id(path: Column) -> Column:
    """Course id of a path: the number for '/class...' pages, 0 otherwise, null if malformed.

    '/classic/7.html' counts as a course page because the prefix has no slash.
    """
    number = F.regexp_extract(F.get(F.split(path, "/"), 2), COURSE_PIECE_PATTERN, 1)
    return F.when(~path.startswith("/class"), F.lit(0)).otherwise(
        F.when(number != "", number.try_cast("int"))
    )


def referer_host(referer: Column) -> Column:
    """Referring host: the second '/'-piece after collapsing '//', or '' when absent.

    Ports, case, spaces and non-ASCII text are kept; nothing is URL-decoded.
    """
    return F.regexp_extract(F.replace(referer, F.lit("//"), F.lit("/")), REFERER_HOST_PATTERN, 1)
