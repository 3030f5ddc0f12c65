"""Whole-history and cross-window reports built on the event and metric
operators: trends, campaign comparison, period summary and user lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import count_if, is_event, percent, round_half_up
from shoplens.operators.metrics import city_or_unknown, window_start_of
from shoplens.session import enable_checkpoints

BASELINE = "(none)"


def metric_trends(hourly: DataFrame, seconds: int = 3600) -> DataFrame:
    """Each window with the change from the window ``seconds`` earlier
    (null when that window had no events).  Every window's figures are sent to
    its own start and to the next one, so the metrics are computed once and the
    work stays spread over windows."""
    values = F.struct("total_events", "active_users", "conversion_pct")
    after = F.col("window_start") + F.expr(f"INTERVAL {int(seconds)} SECONDS")
    absent = F.lit(None)
    sent = hourly.select(F.explode(F.array(
        F.struct(F.col("window_start").alias("at"), values.alias("now"), absent.alias("before")),
        F.struct(after.alias("at"), absent.alias("now"), values.alias("before")))).alias("w"))
    both = (sent.groupBy(F.col("w.at").alias("window_start"))
            .agg(F.max("w.now").alias("now"), F.max("w.before").alias("before"))
            .filter(F.col("now").isNotNull()))
    return both.select(
        "window_start", "now.*",
        *[(F.col(f"now.{c}") - F.col(f"before.{c}")).alias(f"{c}_change")
          for c in ("total_events", "active_users")],
        round_half_up(F.col("now.conversion_pct") - F.col("before.conversion_pct"), 1)
        .alias("conversion_change"))


def merge_periods(calendar: DataFrame) -> DataFrame:
    """Campaign periods with those of one name that overlap or touch made one,
    so that no moment lies in two periods of a name."""
    named = (calendar.filter(F.col("ends_at") > F.col("starts_at"))
             .select(F.coalesce("name", F.lit(BASELINE)).alias("name"), "starts_at", "ends_at"))
    by_start = Window.partitionBy("name").orderBy("starts_at", "ends_at")
    latest_end = F.max("ends_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("starts_at") > latest_end, F.lit(True)).cast("int")
    return (named.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start))
            .groupBy("name", "run").agg(F.min("starts_at").alias("starts_at"),
                                        F.max("ends_at").alias("ends_at")).drop("run"))


def calendar_hours(calendar: DataFrame) -> DataFrame:
    """Each campaign period with one row per UTC hour it overlaps."""
    start_h = F.floor(F.unix_seconds("starts_at") / 3600)
    end_h = F.floor((F.unix_micros("ends_at") - F.lit(1)) / F.lit(3_600_000_000))
    return calendar.select("name", "starts_at", "ends_at",
                           F.explode(F.sequence(start_h, end_h)).alias("hour_bucket"))


def assign_campaigns(ev: DataFrame, calendar: DataFrame, keep: tuple[str, ...] = ()
                     ) -> DataFrame:
    """Each event once per campaign name whose periods contain its time, or
    once under the baseline name when no period does; ``keep`` names extra
    event columns to carry."""
    hours = calendar_hours(merge_periods(calendar))
    tagged = ev.withColumn("hour_bucket", F.floor(F.unix_seconds("ts") / 3600))
    cond = ((tagged["hour_bucket"] == hours["hour_bucket"])
            & (tagged["ts"] >= hours["starts_at"]) & (tagged["ts"] < hours["ends_at"]))
    return (tagged.join(hours, cond, "left")
            .select("seq", "user_id", "event", *keep,
                    F.coalesce(F.col("name"), F.lit(BASELINE)).alias("campaign")))


def campaign_product_lift(ev: DataFrame, calendar: DataFrame) -> DataFrame:
    """Purchases per product in each campaign (and the baseline), the
    product's share of that campaign's purchases, and the change of that
    share against the baseline.  Shares are percentages, one place."""
    bought = ev.filter((F.col("event") == schema.PURCHASE) & F.col("product").isNotNull())
    tagged = assign_campaigns(bought.select("seq", "user_id", "event", "ts", "product"),
                              calendar, keep=("product",))
    per = tagged.groupBy("campaign", "product").agg(F.count(F.lit(1)).alias("purchases"))
    totals = per.groupBy("campaign").agg(F.sum("purchases").alias("_total"))
    per = per.join(totals, "campaign").withColumn("share_pct", round_half_up(
        F.lit(100.0) * F.col("purchases").cast("double") / F.col("_total").cast("double"), 1))
    # A product has one row for each campaign name at most.
    usual = F.max(F.when(F.col("campaign") == BASELINE, F.col("share_pct"))).over(
        Window.partitionBy("product"))
    return (per.withColumn("_usual", F.coalesce(usual, F.lit(0.0)))
            .select("campaign", "product", "purchases", "share_pct",
                    F.when(F.col("campaign") != BASELINE,
                           round_half_up(F.col("share_pct") - F.col("_usual"), 1))
                    .alias("share_lift_pct")))


def compare_campaigns(ev: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events, shoppers and conversion per campaign and for the baseline,
    with each campaign's conversion lift over the baseline."""
    per = (assign_campaigns(ev, calendar).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("active_users"),
        count_if(is_event(schema.ADD_CART)).alias("add_cart"),
        count_if(is_event(schema.PURCHASE)).alias("purchases"))
        .withColumn("conversion_pct", percent(F.col("purchases"), F.col("add_cart"))))
    # One row per campaign name: a tiny table, so one partition is fine.
    baseline = F.max(F.when(F.col("campaign") == BASELINE, F.col("conversion_pct"))).over(
        Window.partitionBy(F.lit(0)))
    lift = F.when(F.col("campaign") != BASELINE,
                  round_half_up(F.col("conversion_pct") - baseline, 1))
    return per.select("campaign", "events", "active_users", "add_cart", "purchases",
                      "conversion_pct", lift.alias("lift_pct"))


def period_summary(ev: DataFrame, k: int = 5) -> DataFrame:
    """One row of whole-history totals, top products and city shares.

    The history is read once, into counts per shopper and purchased product and
    city; all parts come from that far smaller table."""
    enable_checkpoints(ev.sparkSession)
    buys = is_event(schema.PURCHASE)
    counts = (ev.groupBy("user_id", buys.alias("bought"), F.when(buys, F.col("product")).alias("product"),
                         F.when(buys, city_or_unknown()).alias("city"))
              .agg(F.count(F.lit(1)).alias("events"), count_if(is_event(schema.ADD_CART)).alias("add_cart"))
              .checkpoint())
    totals = counts.agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"),
        F.countDistinct("user_id").alias("active_users"),
        F.coalesce(F.sum("add_cart"), F.lit(0)).alias("add_cart"),
        F.coalesce(F.sum(F.when(F.col("bought"), F.col("events"))), F.lit(0)).alias("purchases"),
    ).withColumn("conversion_pct", percent(F.col("purchases"), F.col("add_cart")))
    bought = counts.filter("bought")
    top = (bought.filter(F.col("product").isNotNull()).groupBy("product")
           .agg(F.sum("events").alias("n"))
           .orderBy(F.col("n").desc(), F.col("product").asc()).limit(k)
           .agg(F.array_sort(F.collect_list(F.struct(
               (-F.col("n")).alias("_neg"), F.col("product").alias("product"), "n")))
                .alias("_top"))
           .select(F.transform("_top", lambda e: F.struct(e["product"].alias("product"),
                                                           e["n"].alias("n")))
                   .alias("top_purchased")))
    cities = (bought.groupBy("city").agg(F.sum("events").alias("n"))
              .agg(F.collect_list(F.struct("city", "n")).alias("_c"),
                   F.sum("n").alias("_total"))
              .select(F.map_from_entries(F.transform(
                  "_c", lambda e: F.struct(e["city"], round_half_up(
                      F.lit(100.0) * e["n"] / F.col("_total"), 1))))
                  .alias("city_share")))
    # Three one-row parts, stacked and folded into one row: no join needed.
    parts = (totals.unionByName(top, allowMissingColumns=True)
             .unionByName(cities, allowMissingColumns=True))
    cols = ["total_events", "active_users", "add_cart", "purchases", "conversion_pct",
            "top_purchased", "city_share"]
    row = parts.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
    return row.select("total_events", "active_users", "add_cart", "purchases",
                      "conversion_pct",
                      F.coalesce("top_purchased", F.array().cast(
                          "array<struct<product:string,n:bigint>>")).alias("top_purchased"),
                      F.coalesce("city_share", F.create_map().cast("map<string,double>"))
                      .alias("city_share"))


def high_intent_users(ev: DataFrame, as_of: dt.datetime, minutes: int = 360) -> DataFrame:
    """Users with a cart add and no purchase in ``[as_of - minutes, as_of)``."""
    start = as_of - dt.timedelta(minutes=minutes)
    recent = ev.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(as_of)))
    per_user = recent.groupBy("user_id").agg(
        count_if(is_event(schema.ADD_CART)).alias("cart_adds"),
        F.max(F.when(is_event(schema.ADD_CART), F.col("ts"))).alias("last_add_ts"),
        count_if(is_event(schema.PURCHASE)).alias("_purchases"))
    return (per_user.filter((F.col("cart_adds") > 0) & (F.col("_purchases") == 0))
            .select("user_id", "cart_adds", "last_add_ts"))


def frequent_in_window(ev: DataFrame, min_purchases: int = 3, seconds: int = 86400
                       ) -> DataFrame:
    """Users with at least ``min_purchases`` purchases in one window."""
    return (ev.filter(F.col("event") == schema.PURCHASE)
            .groupBy(window_start_of("ts", seconds).alias("window_start"), "user_id")
            .agg(F.count(F.lit(1)).alias("purchases"))
            .filter(F.col("purchases") >= min_purchases))


def open_sessions_at_risk(summaries: DataFrame, min_views: int = 5) -> DataFrame:
    """Users whose unclosed session has many views and no cart add.  Only a
    logout ends a session, so an unclosed session is always a user's last."""
    return (summaries.filter(~F.col("closed") & (F.col("views") >= min_views)
                             & (F.col("cart_adds") == 0))
            .select("user_id", "session_no", "views", "last_ts"))
