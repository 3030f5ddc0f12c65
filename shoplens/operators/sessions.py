"""Ordered per-user state as Spark window work: sessions, lifetime purchases,
the running cart balance and the per-session classifier inputs.

A user's events are folded in order.  A ``LOGOUT`` closes the session it
belongs to; ``PURCHASE`` empties the cart; a removal floors the cart at zero
at each step.  Written as a plain fold, that would put every event of a user
into one task, and one crawler may hold a third of all rows.  Instead the fold
is rewritten as prefix sums and a segmented running minimum:

* ``session_no`` is the running count of logouts before an event and
  ``lifetime_purchases`` the running count of purchases up to it;
* the cart is the closed form of the Lindley recursion ``x = max(0, x + d)``:
  with ``S`` the running sum of ``d`` (+1 add, -1 remove) and
  ``e = least(S, S - d)``, the cart after an event is ``S - min(e)``, the
  minimum running over the current segment.  A segment starts at a purchase
  (which empties the cart) or at the first event after a logout, so the
  segment id is ``session_no + lifetime_purchases``.

Window functions compute these per user.  Users above a row limit take a second
path: their events are cut into buckets of about that many rows, running values
are computed inside each ``(user, bucket)``, and a summary of four numbers per
bucket is prefix-summed over the user's buckets and joined back as an offset and
a carried minimum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import is_event
from shoplens.session import enable_checkpoints, scratch_path

# Order of a user's events.  Event-time order breaks ties on the landing
# sequence; arrival order uses the landing sequence alone.
EVENT_TIME_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)

# A user with more rows than this is split into buckets of about this many rows;
# everyone else is sorted whole.
DEFAULT_MAX_ROWS_PER_TASK = 1_000_000

STATE_COLUMNS = ["views", "tech_views", "cart_adds", "open_cart", "max_purchase",
                 "lifetime_purchases"]

# Segment index and cart sum share one long: code = -segment * 2^31 + e, so a
# running minimum of the code is the minimum of e within the latest segment.
_SEG_SCALE = 1 << 31


def heavy_users(ev: DataFrame, max_rows: int) -> DataFrame:
    """Users holding more than ``max_rows`` rows, with their row counts (at most
    ``count(ev) / max_rows`` users), written once and read back from then on."""
    path = scratch_path(ev.sparkSession, "heavy_users")
    (ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
     .filter(F.col("n") > max_rows).write.parquet(path))
    return ev.sparkSession.read.parquet(path)


def split_by_rows(ev: DataFrame, order: tuple[str, ...], buckets: int) -> DataFrame:
    """Number the events' buckets: ranges of ``(user, order)`` with near-equal row
    counts, so neither bursts nor outlying times fill one bucket."""
    return (ev.repartitionByRange(buckets, "user_id", *order)
            .withColumn("bucket", F.spark_partition_id().cast("long")))


def scan_user_events(ev: DataFrame, order: tuple[str, ...] = EVENT_TIME_ORDER,
                     max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
                     initial_state: DataFrame | None = None) -> DataFrame:
    """Per-event running state of every user.

    ``ev`` holds usable events (non-null ``event`` and ``user_id``, and ``ts``
    when ordering by event time); landing replays sharing a ``seq`` are
    dropped here, inside the same shuffle.  ``initial_state`` optionally gives
    each user's state before the first event (columns ``user_id`` and
    ``STATE_COLUMNS``): the first session continues it.

    Adds ``session_no`` (logouts strictly before), ``lifetime_purchases``
    (purchases up to and including this event) and ``open_cart`` (cart after
    this event; a logout shows the value it closes with).

    A count of rows per user finds those above ``max_rows_per_task``.  All others
    take one shuffle by user and one sort, and the result stays partitioned by
    user, so that per-session aggregates need no further shuffle.
    """
    heavy = heavy_users(ev, max_rows_per_task)
    heavy_rows = heavy.agg(F.sum("n")).first()[0]
    if not heavy_rows:
        return _scan_whole_users(ev, order, initial_state)
    usual = _scan_whole_users(ev.join(heavy, "user_id", "left_anti"), order, initial_state)
    split = split_by_rows(ev.join(heavy, "user_id", "left_semi"), order,
                          math.ceil(heavy_rows / max_rows_per_task))
    return usual.unionByName(_scan_split_users(split, order, initial_state))


def _carried_state(initial_state: DataFrame) -> DataFrame:
    """Lifetime purchases continue from the saved count; the first segment
    continues from the saved cart, as if min(e) were -cart."""
    return initial_state.select(
        "user_id", F.col("lifetime_purchases").alias("_init_purchases"),
        (-F.col("open_cart")).cast("long").alias("_init_min"))


def _running_values(ev: DataFrame, keys: list[str], order: tuple[str, ...]) -> DataFrame:
    """Running counts and the segmented minimum within each group of ``keys``, as
    if the group started the history; replays are dropped."""
    local = Window.partitionBy(*keys).orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Copies of one landed row are adjacent in this order; keep the first.
    dedup = (ev.withColumn("_prev_seq", F.lag("seq").over(local))
             .filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
             .drop("_prev_seq"))
    flagged = (dedup
               .withColumn("_logout", is_event(schema.LOGOUT).cast("long"))
               .withColumn("_purchase", is_event(schema.PURCHASE).cast("long"))
               .withColumn("_d", F.when(is_event(schema.ADD_CART), F.lit(1))
                           .when(is_event(schema.REMOVE_CART), F.lit(-1))
                           .otherwise(F.lit(0)).cast("long")))
    loc = (flagged
           .withColumn("_l_logouts", F.sum("_logout").over(running) - F.col("_logout"))
           .withColumn("_l_purchases", F.sum("_purchase").over(running))
           .withColumn("_l_s", F.sum("_d").over(running)))
    loc = (loc.withColumn("_l_seg", F.col("_l_logouts") + F.col("_l_purchases"))
           .withColumn("_code", F.col("_l_s") - F.greatest(F.col("_d"), F.lit(0))
                       - F.col("_l_seg") * F.lit(_SEG_SCALE)))
    return loc.withColumn("_l_min", F.min("_code").over(running)
                          + F.col("_l_seg") * F.lit(_SEG_SCALE))


def _with_offsets(loc: DataFrame) -> DataFrame:
    """Final state of each event from its running values, the totals before its
    group (``_o_*``) and the cart minimum carried into it (``_carry``)."""
    local_min = F.col("_o_s") + F.col("_l_min")
    carried = F.when(F.col("_l_seg") == 0, F.col("_carry"))
    state = (loc.withColumn("session_no", F.col("_o_logouts") + F.col("_l_logouts"))
             .withColumn("lifetime_purchases", F.col("_o_purchases") + F.col("_l_purchases"))
             .withColumn("open_cart", F.col("_o_s") + F.col("_l_s")
                         - F.least(local_min, F.coalesce(carried, local_min))))
    return state.drop(*[c for c in state.columns if c.startswith("_") or c == "bucket"])


def _scan_whole_users(ev: DataFrame, order: tuple[str, ...],
                      initial_state: DataFrame | None) -> DataFrame:
    loc = _running_values(ev, ["user_id"], order)
    purchases, carry = F.lit(0), F.lit(None)
    if initial_state is not None:
        loc = loc.join(_carried_state(initial_state), "user_id", "left")
        purchases, carry = F.coalesce("_init_purchases", F.lit(0)), F.col("_init_min")
    zero = F.lit(0).cast("long")
    return _with_offsets(loc.withColumns({
        "_o_logouts": zero, "_o_purchases": purchases.cast("long"), "_o_s": zero,
        "_carry": carry.cast("long")}))


def _scan_split_users(ev: DataFrame, order: tuple[str, ...],
                      initial_state: DataFrame | None) -> DataFrame:
    """The scan of events numbered by ``bucket``.  Their running values are cut from
    their lineage with a reliable checkpoint: the bucket summary and the final join
    must see the same buckets."""
    enable_checkpoints(ev.sparkSession)
    loc = _running_values(ev, ["user_id", "bucket"], order).checkpoint()

    # One summary row per (user, bucket): totals and the tail segment.
    per_bucket = loc.groupBy("user_id", "bucket").agg(
        F.sum("_logout").alias("_b_logouts"),
        F.sum("_purchase").alias("_b_purchases"),
        F.sum("_d").alias("_b_s"),
        F.max("_l_seg").alias("_tail_lseg"),
        F.min("_code").alias("_tail_code"))
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (per_bucket
                  .withColumn("_o_logouts", F.coalesce(F.sum("_b_logouts").over(earlier),
                                                       F.lit(0)))
                  .withColumn("_o_purchases", F.coalesce(F.sum("_b_purchases").over(earlier),
                                                         F.lit(0)))
                  .withColumn("_o_s", F.coalesce(F.sum("_b_s").over(earlier), F.lit(0))))
    carry_in = F.lit(None).cast("long")
    if initial_state is not None:
        per_bucket = (per_bucket.join(_carried_state(initial_state), "user_id", "left")
                      .withColumn("_o_purchases", F.col("_o_purchases")
                                  + F.coalesce(F.col("_init_purchases"), F.lit(0))))
        carry_in = F.col("_init_min")
    # Global segment of the bucket's first local segment and of its tail.
    per_bucket = (per_bucket
                  .withColumn("_g0", F.col("_o_logouts") + F.col("_o_purchases"))
                  .withColumn("_tail_g", F.col("_g0") + F.col("_tail_lseg"))
                  .withColumn("_tail_min", F.col("_o_s") + F.col("_tail_code")
                              + F.col("_tail_lseg") * F.lit(_SEG_SCALE)))
    # The user's first bucket starts from the carried-in state; when its tail
    # is still the first segment, that start is part of the tail's minimum.
    per_bucket = (per_bucket
                  .withColumn("_first", F.lag("bucket").over(by_bucket).isNull())
                  .withColumn("_tail_min", F.when(
                      F.col("_first") & (F.col("_tail_lseg") == 0),
                      F.least(F.col("_tail_min"), F.coalesce(carry_in, F.col("_tail_min"))))
                      .otherwise(F.col("_tail_min"))))
    # A segment spanning buckets is the tail of each of them; its running
    # minimum over those buckets is carried into the next bucket.
    run = (Window.partitionBy("user_id", "_tail_g").orderBy("bucket")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = per_bucket.withColumn("_run_min", F.min("_tail_min").over(run))
    prev_g = F.lag("_tail_g").over(by_bucket)
    prev_min = F.lag("_run_min").over(by_bucket)
    per_bucket = per_bucket.withColumn(
        "_carry", F.when(F.col("_first"), carry_in)
        .when(prev_g == F.col("_g0"), prev_min))
    per_bucket = per_bucket.select("user_id", "bucket", "_o_logouts", "_o_purchases", "_o_s",
                                   "_carry")
    return _with_offsets(loc.join(per_bucket, ["user_id", "bucket"]))


def session_summaries(scanned: DataFrame, initial_state: DataFrame | None = None,
                      view_events=schema.BROWSE_EVENTS,
                      tech_category: str = schema.TECH_CATEGORY) -> DataFrame:
    """One row per ``(user_id, session_no)`` holding an event, with the
    session's view, tech-view and cart-add counts, its highest purchase and a
    ``closed`` flag.  ``last`` holds its logout or, in an open session, the event
    that landed last."""
    browse = F.coalesce(F.col("event").isin(*view_events), F.lit(False))
    tech = browse & F.coalesce(F.col("category") == F.lit(tech_category), F.lit(False))
    out = (scanned.groupBy("user_id", "session_no").agg(
        F.count_if(browse).alias("views"),
        F.count_if(tech).alias("tech_views"),
        F.count_if(is_event(schema.ADD_CART)).alias("cart_adds"),
        F.max(F.when(is_event(schema.PURCHASE), F.col("price"))).alias("_max_price"),
        F.count_if(is_event(schema.LOGOUT)).alias("_logouts"),
        F.count_if(is_event(schema.PURCHASE)).alias("purchases"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.struct(is_event(schema.LOGOUT).alias("logout"), "seq", "ts", "event_time",
                       "agent_type", "open_cart", "lifetime_purchases")).alias("last")))
    max_purchase = F.greatest(F.coalesce(F.col("_max_price"), F.lit(0.0)), F.lit(0.0))
    if initial_state is not None:
        init = initial_state.select(
            "user_id", F.lit(0).cast("long").alias("session_no"),
            *[F.col(c).alias(f"_init_{c}") for c in ("views", "tech_views", "cart_adds",
                                                   "max_purchase")])
        out = out.join(init, ["user_id", "session_no"], "left")
        for c in ("views", "tech_views", "cart_adds"):
            out = out.withColumn(c, F.col(c) + F.coalesce(F.col(f"_init_{c}"), F.lit(0)))
        max_purchase = F.greatest(max_purchase,
                                  F.coalesce(F.col("_init_max_purchase"), F.lit(0.0)))
    return (out.withColumn("max_purchase", max_purchase)
            .withColumn("closed", F.col("_logouts") > 0)
            .drop(*[c for c in out.columns if c.startswith("_")]))


def session_features(summaries: DataFrame) -> DataFrame:
    """The classifier's inputs for each closed session, as of its logout."""
    return (summaries.filter(F.col("closed"))
            .select("last.seq", "user_id", "session_no", "last.ts", "last.event_time",
                    "last.agent_type", "views", "tech_views", "cart_adds", "last.open_cart",
                    "max_purchase", "last.lifetime_purchases"))


def sessionize(scanned: DataFrame) -> DataFrame:
    return scanned.select("seq", "user_id", "ts", "event", "session_no")


def cart_balance(scanned: DataFrame) -> DataFrame:
    return scanned.select("seq", "user_id", "session_no", "open_cart")


def lifetime_purchases(scanned: DataFrame) -> DataFrame:
    return scanned.select("seq", "user_id", "lifetime_purchases")


def session_views(summaries: DataFrame) -> DataFrame:
    return summaries.select("user_id", "session_no", "views", "tech_views", "closed")


def session_cart_adds(summaries: DataFrame) -> DataFrame:
    return summaries.select("user_id", "session_no", "cart_adds")


def session_max_purchase(summaries: DataFrame) -> DataFrame:
    return summaries.select("user_id", "session_no", "max_purchase")


def user_state(summaries: DataFrame) -> DataFrame:
    """Each user's classifier state after their last event: the current
    (unclosed) session's counts and cart (zero right after a logout), lifetime
    purchases and the last event's agent type.  ``summaries`` must come from an
    arrival-order scan."""
    latest = summaries.groupBy("user_id").agg(F.max_by(F.struct(
        "closed", "views", "tech_views", "cart_adds", "max_purchase", "last"),
        "session_no").alias("s"))

    def unless_closed(name: str, zero: Column) -> Column:
        return F.when(F.col("s.closed"), zero).otherwise(F.col(f"s.{name}"))

    none = F.lit(0).cast("long")
    return latest.select(
        "user_id", *[unless_closed(c, none).alias(c) for c in ("views", "tech_views", "cart_adds")],
        unless_closed("last.open_cart", none).alias("open_cart"),
        unless_closed("max_purchase", F.lit(0.0)).alias("max_purchase"),
        "s.last.lifetime_purchases", "s.last.agent_type")


def session_funnel(summaries: DataFrame, seconds: int = 3600) -> DataFrame:
    """Sessions by the window of their first event, and how many of them
    reached a view, a cart add and a purchase: where shoppers drop off."""
    start = F.unix_micros("first_ts")
    width = F.lit(int(seconds) * 1_000_000)
    return (summaries.groupBy(F.timestamp_micros(start - F.pmod(start, width))
                              .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("views") > 0).alias("with_view"),
                 F.count_if(F.col("cart_adds") > 0).alias("with_cart_add"),
                 F.count_if(F.col("purchases") > 0).alias("with_purchase")))
