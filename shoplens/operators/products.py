"""Products and the shoppers who want them: what led to a purchase, what to recommend and how
much to stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import count_if, is_event, utc_date
from shoplens.operators.reports import calendar_hours, merge_periods
from shoplens.session import written

TOUCH_EVENTS = (schema.SEARCH, schema.VIEW_PRODUCT, schema.ADD_CART)
WISH_EVENTS = (schema.ADD_CART, schema.PURCHASE)


def attribute_purchases(scanned: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each purchase of a product with the shopper's touches (searches, views and cart additions) of that
    product since the previous purchase of it, and the campaigns that ran at the first touch.

    ``scanned`` has every event with its session number and the shopper's running count of purchases.
    Events between two purchases of any kind are counted before anything is put in order, so that a
    shopper with very many events has few rows to sort."""
    buys = is_event(schema.PURCHASE)
    touch = F.col("event").isin(*TOUCH_EVENTS)
    steps = (scanned.where(F.col("product").isNotNull() & (touch | buys))
             .withColumn("step", F.col("lifetime_purchases") - buys.cast("long"))
             .groupBy("user_id", "product", "step", "session_no")
             .agg(count_if(touch).alias("touches"), F.min(F.when(touch, F.col("ts"))).alias("first_touch"),
                  F.max(F.when(buys, F.struct("seq", "ts"))).alias("purchase")))
    # A purchase ends its step, so it comes after all touches of the same step.
    in_order = Window.partitionBy("user_id", "product").orderBy("step", "session_no")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    bought = (steps.withColumn("cycle", F.count("purchase").over(before))
              .groupBy("user_id", "product", "cycle")
              .agg(F.max("purchase").alias("purchase"), F.sum("touches").alias("touches"),
                   F.count_distinct(F.when(F.col("touches") > 0, F.col("session_no"))).alias("sessions"),
                   F.min("first_touch").alias("first_touch"))
              .where("purchase is not null")
              .select("purchase.seq", "user_id", "product", "purchase.ts", "touches", "sessions", "first_touch"))
    hours = calendar_hours(merge_periods(calendar))
    running = ((F.floor(F.unix_seconds("first_touch") / 3600) == F.col("hour_bucket"))
               & (F.col("first_touch") >= F.col("starts_at")) & (F.col("first_touch") < F.col("ends_at")))
    return (bought.join(hours, running, "left").groupBy(*bought.columns)
            .agg(F.sort_array(F.collect_set("name")).alias("campaigns")))


def recommend_products(ev: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each shopper that others with the same wishes also wanted.

    A product added to the cart or bought is wanted.  Two products are alike by the cosine of the sets of
    shoppers who want them; a product's score is the sum of its likenesses to all that the shopper wants.

    Shoppers who want exactly the same products get the same recommendations, so everything is counted
    and scored once for each different set of wishes."""
    wants = written(ev.where(F.col("event").isin(*WISH_EVENTS) & F.col("product").isNotNull())
                    .select("user_id", "product").distinct(), "wants")
    # Order-free fingerprint of a set of products, of fixed size however many products it has.
    one, two = F.xxhash64("product"), F.xxhash64(F.lit("second"), "product")
    sets = written(wants.groupBy("user_id").agg(F.count("*").alias("n"), F.bit_xor(one).alias("a"), F.bit_xor(two).alias("b")), "wish_sets")
    groups = sets.groupBy("n", "a", "b").agg(F.min("user_id").alias("like_user"), F.count("*").alias("users"))
    wished = written(wants.join(groups.select(F.col("like_user").alias("user_id"), "users"), "user_id")
                     .withColumnRenamed("user_id", "like_user"), "wishes")

    wanted_by = wished.groupBy("product").agg(F.sum("users").alias("by"))
    other = wished.select("like_user", F.col("product").alias("other"))
    both = (wished.join(other, "like_user").where("product < other")
            .groupBy("product", "other").agg(F.sum("users").alias("both")))
    alike = written(
        both.join(wanted_by, "product").join(wanted_by.select(F.col("product").alias("other"), F.col("by").alias("other_by")), "other")
        .select("product", "other", (F.col("both") / F.sqrt(F.col("by").cast("double") * F.col("other_by"))).alias("likeness")),
        "likenesses")
    either_way = alike.unionByName(alike.select(F.col("other").alias("product"), F.col("product").alias("other"), "likeness"))

    scores = (wished.select("like_user", "product").join(either_way, "product")
              .groupBy("like_user", F.col("other").alias("product")).agg(F.sum("likeness").alias("score"))
              .join(wished.select("like_user", "product"), ["like_user", "product"], "left_anti"))
    best = Window.partitionBy("like_user").orderBy(F.desc(F.round("score", 9)), "product")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    members = sets.join(groups, ["n", "a", "b"]).select("user_id", "like_user")
    return members.join(top, "like_user").select("user_id", "rank", "product", "score")


def forecast_demand(ev: DataFrame, cutoff: dt.datetime, days: int = 7, lookback: int = 28,
                    steady_orders: int = 100) -> DataFrame:
    """Expected and real orders of each known product on each of the ``days`` UTC days from ``cutoff``
    (a UTC midnight).

    A product's level is its mean daily orders over up to ``lookback`` days; the shop's weekday pattern
    scales it, damped by ``steady_orders`` orders a weekday, since few orders show no pattern.  Only events
    that happened and arrived before ``cutoff`` shape the forecast.  ``ev`` has ``ts``, ``arrival_ts``,
    ``event`` and ``product``."""
    end = F.lit(cutoff)
    orders = written(
        ev.where(is_event(schema.PURCHASE) & F.col("product").isNotNull() & (F.col("ts") < end + F.expr(f"interval {int(days)} days")))
        .groupBy("product", utc_date("ts").alias("day"), ((F.col("ts") < end) & (F.col("arrival_ts") < end)).alias("known"))
        .agg(F.count("*").alias("n")), "daily_orders")
    known, first_day = orders.where("known"), utc_date(end)
    recent = known.where(F.col("day") >= F.date_sub(first_day, lookback))

    # The days of the lookback since the first known order, one row each; at most ``lookback``.
    span = recent.agg(F.min("day").alias("since"))
    past = span.where("since is not null").select(F.explode(F.sequence("since", F.date_sub(first_day, 1))).alias("day"))
    daily = past.join(recent.groupBy("day").agg(F.sum("n").alias("n")), "day", "left").fillna(0, ["n"])
    weekday = F.weekday("day").alias("weekday")
    usual = daily.agg(F.avg("n").alias("usual"), F.count("*").alias("past_days"))
    by_weekday = daily.groupBy(weekday).agg(F.sum("n").alias("sold"), F.count("*").alias("times"))

    ahead = ev.sparkSession.range(days).select(F.date_add(first_day, F.col("id").cast("int")).alias("day"))
    pattern = (ahead.withColumn("weekday", F.weekday("day")).join(by_weekday, "weekday", "left").join(F.broadcast(usual))
               .select("day", "past_days", F.coalesce((F.col("sold") + steady_orders) / (F.col("usual") * F.col("times") + steady_orders),
                                                      F.lit(1.0)).alias("factor")))
    levels = known.groupBy("product").agg(
        F.coalesce(F.sum(F.when(F.col("day") >= F.date_sub(first_day, lookback), F.col("n"))), F.lit(0)).alias("sold"))
    real = orders.where(F.col("day") >= first_day).groupBy("product", "day").agg(F.sum("n").alias("orders"))
    # ``pattern`` has one row for each day ahead.
    return (levels.join(F.broadcast(pattern)).join(real, ["product", "day"], "left")
            .select("product", "day", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce(F.col("sold") / F.nullif("past_days", F.lit(0)) * F.col("factor"), F.lit(0.0)).alias("expected")))
