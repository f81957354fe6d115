"""Courses that many conversations share: frequent ordered patterns of who wrote, pauses and priority flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.roles import sender_side
from parley.session import shared_dir

STEPS = {"a": "agent", "c": "customer", "o": "other", "p": "pause", "f": "priority"}
"""A path is a text with one letter per step."""


def _joined(path: Column) -> Column:
    """A path whose equal neighbouring steps are one."""
    return F.regexp_replace(path, r"(.)\1+", "$1")


def conversation_paths(messages: DataFrame, pause_seconds: int = 300) -> DataFrame:
    """Each order's path, and whether any of its messages marks it resolved.

    Messages are put in order within a day of an order at most; the days' paths are joined afterwards.
    """
    pause = pause_seconds * 1_000_000
    message = F.struct(
        F.unix_micros("messageSentTime").alias("t"), F.left(sender_side(), F.lit(1)).alias("side"), F.coalesce("priority", F.lit(False)).alias("flag")
    )
    days = (
        messages.where(F.col("orderId").isNotNull() & F.col("messageSentTime").isNotNull())
        .groupBy("orderId", F.to_date("messageSentTime").alias("day"))
        .agg(F.array_sort(F.collect_set(message)).alias("m"), F.coalesce(F.bool_or("resolution"), F.lit(False)).alias("resolved"))
        .withColumn("flagged", F.array_position("m.flag", True))
    )

    def path(messages: Column, paused: Column, flagged: Column) -> Column:
        """The steps of messages, each with its place from 0."""
        return _joined(F.array_join(F.transform(messages, lambda m, i: F.concat(
            F.when(paused(i), "p").otherwise(""), F.when(i + 1 == flagged, "f").otherwise(""), m["side"])), ""))

    def after_pause(i: Column) -> Column:
        return (i > 0) & (F.get("m.t", i) - F.get("m.t", i - 1) > pause)

    day = F.struct(
        "day",
        F.get("m.t", F.lit(0)).alias("first"),
        F.element_at("m.t", -1).alias("last"),
        path(F.col("m"), after_pause, F.lit(0)).alias("plain"),
        F.when(F.col("flagged") > 0, path(F.col("m"), after_pause, F.col("flagged"))).alias("flagged"),
    )
    first_flag = F.array_position(F.transform("days", lambda d: d["flagged"].isNotNull()), True)
    whole = F.transform("days", lambda d, i: F.concat(
        F.when((i > 0) & (d["first"] - F.get("days.last", i - 1) > pause), "p").otherwise(""),
        F.when(i + 1 == first_flag, d["flagged"]).otherwise(d["plain"]),
    ))
    return (
        days.select("orderId", day.alias("d"), "resolved")
        .groupBy("orderId")
        .agg(F.array_sort(F.collect_list("d")).alias("days"), F.bool_or("resolved").alias("resolved"))
        .select("orderId", _joined(F.array_join(whole, "")).alias("path"), "resolved")
    )


def conversation_path_patterns(messages: DataFrame, min_share: float = 0.1, pause_seconds: int = 300) -> DataFrame:
    """Patterns of steps that at least ``min_share`` of the conversations hold, and how many of those end resolved.

    A conversation's steps are the senders' sides, 'pause' before a message that came over ``pause_seconds`` after the last, and
    'priority' before the first flagged message; equal neighbours are one. It holds a pattern if the pattern's
    steps occur in this order, others between them allowed. Equal paths are merged first. Patterns then grow
    step by step: each path remembers where a pattern's first occurrence ends, and only patterns that are frequent so far go on.
    """
    shared_dir(messages.sparkSession)
    paths = conversation_paths(messages, pause_seconds).groupBy("path").agg(F.count("*").alias("n"), F.count_if("resolved").alias("resolved"))
    # Few paths make many patterns, so they are spread over all tasks however small they are.
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = paths.select("*", F.lit("").alias("pattern"), F.lit(0).alias("at")).repartition(tasks, "path").checkpoint()
    total = held.agg(F.sum("n")).first()[0] or 0
    found = []
    while not found or not found[-1].isEmpty():
        ends = F.array(*[F.struct(F.lit(step).alias("step"), F.expr(f"locate('{step}', path, at + 1)").alias("at")) for step in STEPS])
        ends = F.filter(ends, lambda end: end["at"] > 0)
        longer = held.select("path", "n", "resolved", "pattern", F.explode(ends).alias("end")).select(
            "path", "n", "resolved", F.concat("pattern", "end.step").alias("pattern"), "end.at"
        )
        frequent = longer.groupBy("pattern").agg(F.sum("n").alias("conversations"), F.sum("resolved").alias("resolved"))
        found.append(frequent.where(F.col("conversations") / total >= min_share).checkpoint())
        # Paths stay where they are; dealing them by pattern would bring all that hold a common one to a single task.
        held = longer.join(F.broadcast(found[-1].select("pattern")), "pattern", "left_semi").select(held.columns).checkpoint()
    names = F.create_map(*[F.lit(text) for step in STEPS.items() for text in step])
    return reduce(DataFrame.unionByName, found).select(
        F.transform(F.split("pattern", ""), lambda step: names[step]).alias("pattern"), "conversations", "resolved"
    )
