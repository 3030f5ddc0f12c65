"""Audience labels on a stream that late events still correct.

A shopper's events are applied in a fixed order (``seq``), however they arrive.  After each
micro-batch the classifier state of its shoppers is saved with the place of their last event.
An event that belongs before that place takes its shopper back to the last saved state before
it: the events since then are applied again, and labels that change are published again.
Shoppers whose events come in order only need their new events.

Events are landed in a table, so nothing is held in memory between micro-batches, and the scan
of a very active shopper is split over several tasks as in the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import sessions
from shoplens.operators.audiences import audience_rules, join_labels, matched_labels
from shoplens.streaming.batch_log import BatchLog, newest

EVENT = ("user_id string, ts timestamp, event string, category string, price double, event_time string, "
         "agent_type string, arrived timestamp")
STATE = ("user_id string, views long, tech_views long, cart_adds long, open_cart long, max_purchase double, "
         "lifetime_purchases long, agent_type string")
LABELS = "user_id string, agent_type string, labels array<string>, audiencias string, timestamp string, ts timestamp"


def current_audiences(spark: SparkSession, path: str, seq: str = "long") -> DataFrame:
    """Every labelled logout that a job published to ``path``, with its newest labels."""
    return newest(BatchLog(spark, path, f"seq {seq}, {LABELS}").read(), ["seq"]).where(F.size("labels") > 0)


@dataclass(frozen=True)
class ShopperLog:
    """Landed events and saved states of shoppers, for folds that late events can take back.

    ``event`` and ``state`` are the columns of both tables besides ``seq``, which orders a shopper's
    events and tells them apart; both have a ``user_id``, and events have ``arrived``, equal on
    copies.  ``lead`` is the part of ``seq`` by which old events can be skipped.
    """

    folder: str
    seq: str
    lead: str
    event: str
    state: str

    def states(self, spark: SparkSession) -> BatchLog:
        return BatchLog(spark, f"{self.folder}/states", f"seq {self.seq}, first {self.seq}, {self.state}")

    def open(self, events: DataFrame, number: int) -> tuple[DataFrame, DataFrame]:
        """Land a micro-batch.  Returns the events to apply now and their shoppers, each with the
        saved state to ``start`` from (null: none) and whether events were ``late``.  Both are persisted."""
        spark = events.sparkSession
        landed = BatchLog(spark, f"{self.folder}/events", f"seq {self.seq}, {self.event}")
        first, last = events.agg(F.min("arrived"), F.max("arrived")).first()
        known = landed.before(number).where(F.col("arrived").between(F.lit(first), F.lit(last))).select("seq")
        new = landed.add(events.distinct().join(known, "seq", "left_anti"), number, ["seq"])
        shoppers = self._starting_points(new, self.states(spark).read().where(F.col("batch") < number)).persist()
        late = shoppers.where("late")
        since, n_late = late.agg(F.min("since"), F.count("*")).first()
        if n_late:
            older = landed.before(number).where(F.col(self.lead) >= F.lit(since))
            new = new.unionByName(older.join(late.select("user_id", "start"), "user_id")
                                  .where("start.seq is null or seq > start.seq").drop("start"))
        return new.persist(), shoppers

    def _starting_points(self, new: DataFrame, states: DataFrame) -> DataFrame:
        """A state no longer holds once an event from before its place came later.  ``since`` tells
        from where on landed events are needed."""
        first = new.groupBy("user_id").agg(F.min("seq").alias("first"))
        later = Window.partitionBy("user_id").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
        at = F.struct("seq", *[c for c in states.columns if c not in ("seq", "first", "batch")])
        saved = (states.withColumns({"_later": F.min("first").over(later), "state": at,
                                     "_first": F.min("first").over(Window.partitionBy("user_id"))})
                 .where("_later is null or _later > seq"))
        return (first.join(saved.select("user_id", "seq", "_first", "state"), "user_id", "left")
                .groupBy("user_id", "first").agg(
                    F.max(F.when(F.col("seq") < F.col("first"), F.col("state"))).alias("start"),
                    F.coalesce(F.max("seq") > F.col("first"), F.lit(False)).alias("late"),
                    F.min("_first").alias("_oldest"))
                .withColumn("seq", F.coalesce("start.seq", F.least("_oldest", "first")))
                .withColumn("since", F.col(self.lead)).drop("_oldest", "seq"))

    def save(self, states: DataFrame, applied: DataFrame, shoppers: DataFrame, number: int) -> None:
        """Save the states of shoppers after their last applied event."""
        ends = applied.groupBy("user_id").agg(F.max("seq").alias("seq")).join(shoppers.select("user_id", "first"), "user_id")
        self.states(states.sparkSession).add(states.join(ends, "user_id"), number, ["user_id"])


@dataclass(frozen=True)
class AudienceJob:
    """``folder`` keeps landed events and saved states, ``out`` the published labels.

    ``seq`` and ``lead`` are those of ``ShopperLog``.  ``emit`` gets changed labels (an empty
    list withdraws earlier ones) and the micro-batch's number before they are written.
    """

    folder: str
    out: str
    seq: str = "long"
    lead: str = "seq"
    emit: Callable[[DataFrame, int], None] | None = None

    def apply(self, events: DataFrame, number: int) -> None:
        """Apply a micro-batch of usable events (the columns of ``EVENT`` and ``seq``)."""
        if events.isEmpty():
            return
        log = ShopperLog(self.folder, self.seq, self.lead, EVENT, STATE)
        replayed, shoppers = log.open(events, number)
        start = shoppers.where("start is not null").select("start.*")
        scan = sessions.scan_user_events(replayed, order=sessions.ARRIVAL_ORDER, initial_state=start)
        summaries = sessions.session_summaries(scan, initial_state=start).persist()
        late = shoppers.where("late")
        self._publish(events.sparkSession, number, sessions.session_features(summaries), None if late.isEmpty() else late)
        log.save(sessions.user_state(summaries), replayed, shoppers, number)
        for frame in (summaries, replayed, shoppers):
            frame.unpersist()

    def _publish(self, spark: SparkSession, number: int, features: DataFrame, late: DataFrame | None) -> None:
        """Publish labels that are new or differ from those published before."""
        table = BatchLog(spark, self.out, f"seq {self.seq}, {LABELS}")
        labelled = (features.withColumn("labels", matched_labels(audience_rules()))
                    .withColumns({"audiencias": join_labels(F.col("labels")), "timestamp": F.col("event_time")}))
        if late is None:
            changed = labelled.where(F.size("labels") > 0)
        else:
            before = newest(table.read().where(F.col("batch") < number).join(late.select("user_id"), "user_id", "left_semi"), ["seq"])
            changed = (labelled.join(before.select("seq", F.col("audiencias").alias("_before")), "seq", "left")
                       .where(F.coalesce("_before", F.lit("")) != F.col("audiencias")))
        changed = changed.select("seq", "user_id", "agent_type", "labels", "audiencias", "timestamp", "ts").persist()
        if self.emit:
            self.emit(changed, number)
        table.add(changed, number, ["seq"])
        changed.unpersist()
