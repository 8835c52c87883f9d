"""Whole-table replacement: readers see only complete versions."""

import os

from streamtally.sinks import snapshots


def test_readers_skip_incomplete_versions(spark, scratch):
    table = f"{scratch}/table"
    first = snapshots.publish(spark.createDataFrame([(1,)], "x int"), table)
    assert [r.x for r in snapshots.read_latest(spark, table).collect()] == [1]
    # A newer version whose writer has not finished: data files but no _SUCCESS marker.
    newer = f"{table}/v={int(first.rsplit('=', 1)[1]) + 10}"
    spark.createDataFrame([(2,)], "x int").write.parquet(newer)
    os.remove(os.path.join(newer, "_SUCCESS"))
    assert [r.x for r in snapshots.read_latest(spark, table).collect()] == [1]
    snapshots.publish(spark.createDataFrame([(3,)], "x int"), table)
    assert [r.x for r in snapshots.read_latest(spark, table).collect()] == [3]
