"""Comparisons of landed text files, given as rows of their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_files(lines: DataFrame) -> DataFrame:
    """(file_name, original_file, lines) for every file that holds the same lines as an earlier one.

    ``lines`` has file_name, line_id, line_no and value; the file with the smallest line_id is the
    earliest. Sums of line hashes, which don't depend on order, find the files that may be
    equal. Their lines are then compared with the original's one by one.
    """
    line = F.xxhash64("line_no", "value")
    prints = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.min("line_id").alias("first_id"),
        F.sum(F.shiftrightunsigned(line, 32)).alias("high"), F.sum(line.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
    alike = ["lines", "high", "low"]
    originals = (prints.groupBy(*alike).agg(F.min(F.struct("first_id", "file_name"))["file_name"].alias("original_file"),
                                            F.count("*").alias("files")).where("files > 1").drop("files"))
    # Every file of a group, its original too; most files are in none and go no further.
    members = prints.join(originals, alike).select("file_name", "original_file", "lines")
    counted = (lines.join(members, "file_name").groupBy("original_file", "file_name", "line_no", "value", "lines")
               .agg(F.count("*").alias("times")))
    first = counted.where("file_name = original_file").select("original_file", "line_no", "value", "times")
    return (counted.where("file_name <> original_file").join(first, ["original_file", "line_no", "value", "times"])
            .groupBy("file_name", "original_file", "lines").agg(F.sum("times").alias("equal"))
            .where("equal = lines").select("file_name", "original_file", "lines"))
