"""Audiences over time: who belongs to each and since when, and labels that late events changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.operators.audiences import audience_rules, join_labels, matched_labels


def audience_memberships(features: DataFrame) -> DataFrame:
    """Unbroken runs of a shopper's logouts that carry a label.

    ``features`` are those of all closed sessions; session numbers count a shopper's logouts
    without gaps, so a run's logouts keep the same distance between session number and
    their number among the label's logouts.  ``left_at`` is the time of the next logout, which
    lacks the label, and null for current members.
    """
    in_order = Window.partitionBy("user_id").orderBy("session_no")
    of_label = Window.partitionBy("user_id", "label").orderBy("session_no")
    labelled = (features.withColumn("next_ts", F.lead("ts").over(in_order))
                .select("user_id", "session_no", "seq", "ts", "next_ts",
                        F.explode(matched_labels(audience_rules())).alias("label"))
                .withColumn("run", F.col("session_no") - F.row_number().over(of_label)))
    first, last = (f(F.struct("session_no", "seq", "ts", "next_ts")) for f in (F.min, F.max))
    return (labelled.groupBy("user_id", "label", "run")
            .agg(first.alias("first"), last.alias("last"), F.count("*").alias("sessions"))
            .select("first.seq", "label", "user_id", F.col("first.ts").alias("joined_at"),
                    F.col("last.next_ts").alias("left_at"), "sessions"))


def audience_corrections(published: DataFrame, correct: DataFrame) -> DataFrame:
    """Logouts whose labels differ between two orders of the same events.

    Both sides are session features: ``published`` with events in the order of their arrival,
    ``correct`` in the order of their own times.  Labels are joined to one text, which is empty
    where a logout has none; an empty ``audiencias`` withdraws the published record.
    """
    labels = join_labels(matched_labels(audience_rules()))
    before = published.select("seq", labels.alias("published"))
    after = correct.select("seq", "user_id", "agent_type", F.col("event_time").alias("timestamp"), labels.alias("audiencias"))
    return (after.join(before, "seq").where("published <> audiencias")
            .select("seq", "user_id", "agent_type", "timestamp", "published", "audiencias"))


def audience_outcomes(scanned: DataFrame, features: DataFrame, days: int = 7) -> DataFrame:
    """What shoppers did in the days after each label: who came back, who bought and how soon.

    ``scanned`` has all events, ``features`` the closed sessions.  Only logouts that are followed
    by the full number of days count; those without a label stand under ``(none)``."""
    latest = scanned.agg(F.max("ts")).first()[0]
    after = Window.partitionBy("user_id").orderBy(F.desc("ts"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.expr(f"interval {int(days)} days")
    bought = F.when(F.col("event") == schema.PURCHASE, F.col("ts"))
    follow = (scanned.select("user_id", "seq", "ts", "event", F.min("ts").over(after).alias("next"),
                             F.min(bought).over(after).alias("purchase"))
              .where(F.col("event") == schema.LOGOUT).select("seq", "next", "purchase"))
    labels = matched_labels(audience_rules())
    sessions = (features.where(F.col("ts") <= F.lit(latest) - length).join(follow, "seq")
                .select("user_id", "ts", "next", F.when(F.col("purchase") <= F.col("ts") + length, F.col("purchase")).alias("purchase"),
                        F.explode(F.when(F.size(labels) > 0, labels).otherwise(F.array(F.lit("(none)")))).alias("label")))
    hours = (F.unix_micros("purchase") - F.unix_micros("ts")) / 3_600_000_000
    returned = F.coalesce(F.col("next") <= F.col("ts") + length, F.lit(False))
    return sessions.groupBy("label").agg(
        F.count("*").alias("sessions"), F.countDistinct("user_id").alias("users"),
        F.avg(returned.cast("double")).alias("returned_share"),
        F.avg(F.col("purchase").isNotNull().cast("double")).alias("bought_share"), F.avg(hours).alias("hours_to_purchase"))
