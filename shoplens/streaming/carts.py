"""Cart reminders: what a shopper's cart still holds some time after the last addition.

A shopper's cart events are folded in order of arrival with a plain dictionary of products.
The cart and the addition that waits for its reminder are saved after each micro-batch.  A late
event takes its shopper back to an earlier state, and reminders that change are published again;
one without items withdraws the earlier reminder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import shoplens
from shoplens import schema
from shoplens.streaming.batch_log import BatchLog, newest
from shoplens.streaming.replays import ShopperLog

# Ship this package's code to Python workers with the fold.
cloudpickle.register_pickle_by_value(shoplens)

SEQ = "struct<arrival_ts:timestamp,seq:bigint>"
ITEMS = "array<struct<product:string,n:bigint>>"
CART = f"user_id string, addition bigint, due_ts timestamp, items {ITEMS}"
EVENT = "user_id string, event string, product string, arrived timestamp"
REMINDER = f"seq bigint, user_id string, due_ts timestamp, items {ITEMS}"
_ITEMS = pa.list_(pa.struct([("product", pa.string()), ("n", pa.int64())]))
_TIME = pa.timestamp("us", "UTC")


def cart_events(events: DataFrame) -> DataFrame:
    """Landed events that change a cart, in the columns of the fold."""
    kinds = (F.col("event") == schema.PURCHASE) | (
        F.col("event").isin(schema.ADD_CART, schema.REMOVE_CART) & F.col("product").isNotNull())
    return events.where(F.col("user_id").isNotNull() & kinds).select(
        F.struct("arrival_ts", "seq").alias("seq"), "user_id", "event", "product", F.col("arrival_ts").alias("arrived"))


def current_reminders(spark: SparkSession, path: str) -> DataFrame:
    """The reminders published to ``path`` that were not withdrawn."""
    return newest(BatchLog(spark, path, REMINDER).read(), ["seq"]).where(F.size("items") > 0)


def _fold(wait: dt.timedelta):
    """Carts of shoppers from their saved state and later events, sorted by shopper and place.

    Gives a row for each addition that is followed by no addition or purchase until it is due,
    with the cart at that time, and a row without a ``proven`` flag for each shopper's last cart."""
    def items(cart: dict[str, int]) -> list[dict]:
        return [{"product": p, "n": cart[p]} for p in sorted(cart)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, cart, waiting, out = None, {}, None, []

        def give(proven: bool) -> None:
            addition, due = waiting or (None, None)
            out.append({"user_id": user, "addition": addition, "due_ts": due, "items": items(cart), "proven": proven})

        for batch in batches:
            for row in batch.to_pylist():
                if row["user_id"] != user:
                    if user is not None:
                        give(False)
                    user, cart, waiting = row["user_id"], {}, None
                if row["event"] is None:  # the saved state
                    cart = {i["product"]: i["n"] for i in row["items"]}
                    waiting = (row["addition"], row["due_ts"]) if row["due_ts"] else None
                    continue
                if waiting and row["arrived"] > waiting[1]:
                    give(True)
                    waiting = None
                if row["event"] == schema.PURCHASE:
                    cart, waiting = {}, None
                elif row["event"] == schema.ADD_CART:
                    cart[row["product"]] = cart.get(row["product"], 0) + 1
                    waiting = row["seq"]["seq"], row["arrived"] + wait
                elif cart.get(row["product"], 0) > 1:
                    cart[row["product"]] -= 1
                else:
                    cart.pop(row["product"], None)
            yield _carts(out)
            out = []
        if user is not None:
            give(False)
            yield _carts(out)

    return run


def _carts(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("user_id", pa.string()), ("addition", pa.int64()), ("due_ts", _TIME), ("items", _ITEMS), ("proven", pa.bool_())]))


@dataclass(frozen=True)
class ReminderJob:
    """``folder`` keeps landed events and carts, ``out`` the published reminders.  ``emit`` gets
    the reminders to send before they are written."""

    folder: str
    out: str
    minutes: int = 60
    emit: Callable[[DataFrame, int], None] | None = None

    @property
    def _log(self) -> ShopperLog:
        return ShopperLog(self.folder, SEQ, "seq.arrival_ts", EVENT, CART)

    def _progress(self, spark: SparkSession) -> BatchLog:
        return BatchLog(spark, f"{self.folder}/progress", "arrived timestamp")

    def apply(self, events: DataFrame, number: int) -> None:
        """Apply a micro-batch of landed events and publish the reminders that fall due with it."""
        spark = events.sparkSession
        changes = cart_events(events).persist()
        if changes.isEmpty():
            return
        applied, shoppers = self._log.open(changes, number)
        rows = applied.unionByName(shoppers.where("start is not null").select("start.*"), allowMissingColumns=True)
        found = (rows.repartition("user_id").sortWithinPartitions("user_id", "seq")
                 .mapInArrow(_fold(dt.timedelta(minutes=self.minutes)), f"{CART}, proven boolean").persist())
        self._log.save(found.where("not proven").drop("proven"), applied, shoppers, number)

        progress = self._progress(spark)
        progress.add(changes.agg(F.max("arrived").alias("arrived")), number, ["arrived"])
        before, now = (progress.before(n).agg(F.max("arrived")).first()[0] for n in (number, number + 1))
        due = found.where((F.col("proven") | (F.col("due_ts") < F.lit(now))) & (F.size("items") > 0)).select(
            F.col("addition").alias("seq"), "user_id", "due_ts", "items")
        published = self._published(spark, number, shoppers)
        gone = published.where(F.size("items") > 0).join(due, "seq", "left_anti").withColumn("items", F.array().cast(ITEMS))
        changed = due.join(published.select("seq", "items"), ["seq", "items"], "left_anti")
        others = self._waiting(spark, number, before, now).join(shoppers, "user_id", "left_anti")
        self._publish(changed.unionByName(gone).unionByName(others), number)
        for frame in (found, applied, shoppers, changes):
            frame.unpersist()

    def _published(self, spark: SparkSession, number: int, shoppers: DataFrame) -> DataFrame:
        """What was published for additions that the fold has just seen (again)."""
        start = shoppers.select("user_id", F.col("start.seq").alias("_from"), F.col("start.addition").alias("_waiting"))
        added = F.struct((F.col("due_ts") - F.expr(f"interval {int(self.minutes)} minutes")).alias("arrival_ts"), "seq")
        table = BatchLog(spark, self.out, REMINDER).read().where(F.col("batch") < number)
        return (newest(table, ["seq"]).join(start, "user_id")
                .where(F.col("_from").isNull() | (added > F.col("_from")) | (F.col("seq") == F.col("_waiting")))
                .drop("_from", "_waiting"))

    def finish(self, spark: SparkSession) -> None:
        """Publish the reminders that are still waiting, at the end of a finite input."""
        number, arrived = self._progress(spark).read().agg(F.max("batch"), F.max("arrived")).first()
        if number is not None:
            self._publish(self._waiting(spark, number + 1, arrived, None), number)

    def _waiting(self, spark: SparkSession, number: int, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
        """Unpublished reminders from the newest carts of shoppers that fall due between two times."""
        carts = self._log.states(spark).read().where(F.col("batch") < number)
        due = carts.where(F.col("due_ts").isNotNull() & (F.size("items") > 0))
        if since is not None:
            due = due.where(F.col("due_ts") >= F.lit(since))
        if until is not None:
            due = due.where(F.col("due_ts") < F.lit(until))
        latest = (carts.join(due.select("user_id").distinct(), "user_id", "left_semi")
                  .groupBy("user_id").agg(F.max("batch").alias("batch")))
        published = BatchLog(spark, self.out, REMINDER).read().select("seq", "items")
        return (due.join(latest, ["user_id", "batch"]).select(F.col("addition").alias("seq"), "user_id", "due_ts", "items")
                .join(published, ["seq", "items"], "left_anti"))

    def _publish(self, reminders: DataFrame, number: int) -> None:
        reminders = reminders.persist()
        if self.emit:
            self.emit(reminders, number)
        BatchLog(reminders.sparkSession, self.out, REMINDER).add(reminders, number, ["seq"])
        reminders.unpersist()
