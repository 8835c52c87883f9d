"""When log collectors fell silent, and whether others kept reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Event times have at most 14 digits of milliseconds, so halving them 47 times leaves one span.
TIME_BITS = 47
ALWAYS = (1 << TIME_BITS) - 1


def _covering_spans(first: str, last: str) -> Column:
    """The fewest spans (level, number) of 2^level milliseconds that cover ``first`` to ``last``, two a level at most."""
    whole = (f"shiftright({first} + shiftleft(1L, k) - 1, k)", f"shiftright({last} + 1, k)")
    wider = [bound.replace("k)", "k + 1)") for bound in whole]
    return F.expr(f"""flatten(transform(sequence(0, {TIME_BITS}), k -> transform(filter(
        array_distinct(array({whole[0]}, {whole[1]} - 1)),
        n -> n >= {whole[0]} and n < {whole[1]} and not (shiftright(n, 1) >= {wider[0]} and shiftright(n, 1) < {wider[1]})),
        n -> struct(k as level, n as number))))""")


def collector_outages(events: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """One row per silence of ``gap_seconds`` or more: host, silent_from, silent_to, and others that reported meanwhile.

    ``events`` have a map ``headers`` with ``host`` and ``timestamp`` (1 to 14 digits of epoch
    milliseconds); those without are left out. A silence that lasts to the end has a null
    ``silent_to``. Events are first reduced to the first and last of each collector and
    stretch of ``gap_seconds``, within which no silence fits, so a busy collector is combined
    before it is sorted. Collectors that did not report during a silence are those with a
    longer pause around it; the two are matched through the spans of time that they share.
    """
    gap = gap_seconds * 1000
    stamp = F.col("headers")["timestamp"]
    times = events.select(F.col("headers")["host"].alias("host"), F.when(stamp.rlike(r"^[0-9]{1,14}\z"), stamp.cast("long")).alias("at"))
    parts = times.where("host is not null and at is not null").groupBy("host", F.floor(F.col("at") / gap).alias("part")).agg(
        F.min("at").alias("start"), F.max("at").alias("end"))
    order = Window.partitionBy("host").orderBy("part")
    steps = parts.select("host", "start", "end", F.lag("end").over(order).alias("before"), F.lead("start").over(order).alias("after"))
    # Pauses between events, before a collector's first event and after its last.
    pauses = steps.select("host", F.explode(F.array(
        F.struct(F.col("end").alias("since"), F.coalesce("after", F.lit(ALWAYS)).alias("until")),
        F.when(F.col("before").isNull(), F.struct(F.lit(-1).cast("long").alias("since"), F.col("start").alias("until")))
    )).alias("pause")).select("host", "pause.*").where(F.col("until") - F.col("since") >= gap)
    newest = parts.agg(F.max("end").alias("newest"))
    silences = pauses.where("since >= 0").join(F.broadcast(newest), F.least("until", "newest") - F.col("since") >= gap).drop("newest")

    around = pauses.select(F.col("host").alias("other"), F.col("since").alias("other_since"), F.col("until").alias("other_until"),
                           F.explode(_covering_spans("greatest(since, 0L)", "until")).alias("span"))
    places = F.transform(F.sequence(F.lit(0), F.lit(TIME_BITS)), lambda k: F.struct(
        k.alias("level"), F.call_function("shiftright", F.col("since"), k).alias("number")))
    quiet = (silences.withColumn("span", F.explode(places)).join(around, "span")
             .where("other != host and other_since <= since and other_until >= until")
             .groupBy("host", "since").agg(F.count("*").alias("quiet")))
    collectors = parts.agg(F.count_distinct("host").alias("collectors"))
    return silences.join(quiet, ["host", "since"], "left").join(F.broadcast(collectors), F.lit(True)).select(
        "host", F.timestamp_millis("since").alias("silent_from"),
        F.when(F.col("until") < ALWAYS, F.timestamp_millis("until")).alias("silent_to"),
        (F.col("collectors") - 1 - F.coalesce("quiet", F.lit(0))).alias("others"))
