"""What a watermark delay costs: events and windows lost to late arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.metrics import window_start_of
from shoplens.session import written

MINUTE_MICROS = 60_000_000


def latest_before(ev: DataFrame) -> DataFrame:
    """Adds ``latest``: the latest ``ts`` of all events that arrived before this one.

    Arrival is one sequence over the whole history, so it is cut into ranges of near-equal row
    counts; each range starts from the latest time of the ranges before it."""
    cut = written(ev.repartitionByRange("arrival_ts", "seq").withColumn("part", F.spark_partition_id()), "arrivals")
    # One row for each range: as many as there are shuffle partitions.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut.groupBy("part").agg(F.max("ts").alias("top")).select("part", F.max("top").over(earlier).alias("carried"))
    within = Window.partitionBy("part").orderBy("arrival_ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("in_part", F.max("ts").over(within)).join(carried, "part")
            .withColumn("latest", F.greatest("in_part", "carried")).drop("part", "in_part", "carried"))


def watermark_costs(ev: DataFrame, delays: Sequence[int], seconds: int = 15) -> DataFrame:
    """Per delay (minutes) and topic: all events, those dropped because the watermark had passed the end
    of their window, and the windows that lose any.

    ``ev`` has ``seq``, ``topic``, ``ts`` and ``arrival_ts``.  The watermark moves with every event; a
    stream that moves it once per batch drops no more than this."""
    start = window_start_of("ts", seconds)
    late = F.unix_micros("latest") - F.unix_micros(start) - seconds * 1_000_000
    lost = [F.count_if(F.coalesce(F.col("late") >= d * MINUTE_MICROS, F.lit(False))).alias(f"lost_{i}")
            for i, d in enumerate(delays)]
    windows = (latest_before(ev).select("topic", start.alias("window_start"), late.alias("late"))
               .groupBy("topic", "window_start").agg(F.count("*").alias("events"), *lost))
    costs = [F.struct(F.lit(int(d)).alias("delay_minutes"), F.sum(f"lost_{i}").alias("dropped"),
                      F.count_if(F.col(f"lost_{i}") > 0).alias("damaged_windows")) for i, d in enumerate(delays)]
    per_topic = windows.groupBy("topic").agg(F.sum("events").alias("events"), F.array(*costs).alias("costs"))
    return (per_topic.select("topic", "events", F.explode("costs").alias("c"))
            .select("c.delay_minutes", "topic", "events", "c.dropped", "c.damaged_windows"))
