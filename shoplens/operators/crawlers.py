"""Accounts that are active around the clock as no person could be."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.metrics import HOUR, window_start_of


def sleepless_stretches(ev: DataFrame, pause_hours: int = 4, span_hours: int = 24) -> DataFrame:
    """Longest runs of a user's events without a pause of ``pause_hours`` that last ``span_hours`` or more.

    Events within one hour always belong together, so they are counted before the shuffle and
    an account has one row for each hour, however busy it is."""
    hours = ev.groupBy("user_id", window_start_of("ts", HOUR).alias("hour")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("hour")
    pause, span = (F.expr(f"interval {int(h)} hours") for h in (pause_hours, span_hours))
    opens = F.coalesce(F.col("first") >= F.lag("last").over(in_order) + pause, F.lit(True)).cast("int")
    return (hours.withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
            .groupBy("user_id", "run").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                                           F.sum("n").alias("events"))
            .where(F.col("ended_at") >= F.col("started_at") + span).drop("run"))
