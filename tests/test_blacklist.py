"""Blacklist keying, flagging and filtering."""

from streamtally.operators import blacklist as bl

# Visitor lines made up for the test.
LINES = ["20190608,zs", "20190608,ls,extra", "20190608,ww", "20190608,ww", "20190608,ZS", "20190608, zs",
         "20190608,,x", "20190608", "20190608,", "", "20190608,zs "]


def frames(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id long, value string")
    names = spark.createDataFrame([("zs",), ("ls",), ("zs",)], "name string")
    return lines, names


def test_filter_flag_rejects_and_hits(spark):
    lines, names = frames(spark)
    keyed = bl.key_by_field(lines)
    kept = sorted(r.value for r in bl.drop_blacklisted(keyed, names).collect())
    assert kept == sorted(["20190608,ww", "20190608,ww", "20190608,ZS", "20190608, zs", "20190608,,x",
                           "20190608,zs "])
    flags = {r.line_id: r.blocked for r in bl.flag_blacklisted(keyed, names).collect()}
    assert len(flags) == keyed.count() == 8
    assert flags[0] is True and flags[1] is True and flags[2] is False and flags[10] is False
    rejected = sorted(r.value for r in bl.rejected_lines(lines).collect())
    assert rejected == sorted(["20190608", "20190608,", ""])
    hits = {(r.day, r.name): r.removed for r in bl.blacklist_hits_by_day(keyed, names).collect()}
    assert hits == {("20190608", "zs"): 1, ("20190608", "ls"): 1}


def test_literal_key_table_filters_like_a_table(spark):
    from streamtally.sources.tables import key_table
    lines, _ = frames(spark)
    names = key_table(spark, ["zs", "ls"])
    kept = bl.drop_blacklisted(bl.key_by_field(lines), names).count()
    assert kept == 6
