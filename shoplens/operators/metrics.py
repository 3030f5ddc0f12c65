"""Tumbling-window traffic metrics and product rankings.

All metrics are computed per tumbling window of ``seconds`` over a time
column (event time ``ts`` by default, ``arrival_ts`` for arrival time),
aligned to the epoch.  Only windows holding an event appear.

The full dashboard record is built in two aggregation steps so that no
window's events are ever gathered in one place: every event is exploded
into ``(dimension, key)`` pairs that are counted per window with map-side
partial aggregation, the product counts are cut to the top ``k`` per window,
and the small per-window remainder is folded into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import (
    count_if, duration, is_event, percent, round_half_up,
)

HOUR = 3600
DAY = 86400


def window_of(time_col: str, seconds: int) -> Column:
    """The tumbling window struct, as streaming aggregations need it."""
    return F.window(time_col, duration(seconds))


def window_start_of(time_col: str, seconds: int) -> Column:
    """Start of the tumbling window holding ``time_col``, aligned to the
    epoch.  Batch jobs group on this plain timestamp, which is cheaper to
    hash and sort than the window struct."""
    micros = F.unix_micros(F.col(time_col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(int(seconds) * 1_000_000)))


def _flatten_window(df: DataFrame, seconds: int) -> DataFrame:
    cols = [c for c in df.columns if c != "window_start"]
    end = F.col("window_start") + F.expr(f"INTERVAL {int(seconds)} SECONDS")
    return df.select("window_start", end.alias("window_end"), *cols)


def _by_window(ev: DataFrame, seconds: int, time_col: str, *keys) -> "GroupedData":
    return ev.groupBy(window_start_of(time_col, seconds).alias("window_start"), *keys)


def event_totals(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    """All events per window, unknown event names included."""
    return _flatten_window(_by_window(ev, seconds, time_col)
                           .agg(F.count(F.lit(1)).alias("total_events")), seconds)


def events_per_second(total: Column, seconds: int) -> Column:
    """Count over the nominal window length, rounded to two places."""
    return round_half_up(total.cast("double") / F.lit(float(seconds)), 2)


def event_rate(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    return (event_totals(ev, seconds, time_col)
            .select("window_start",
                    events_per_second(F.col("total_events"), seconds).alias("events_per_second")))


def active_users(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    """Exact number of distinct users per window."""
    return (_by_window(ev, seconds, time_col)
            .agg(F.countDistinct("user_id").alias("active_users")))


def events_by_type(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    """Count per exact event name per window."""
    return _by_window(ev, seconds, time_col, "event").agg(F.count(F.lit(1)).alias("n"))


def _counts_by(ev: DataFrame, key: str, seconds: int, time_col: str) -> DataFrame:
    return _by_window(ev, seconds, time_col, key).agg(F.count(F.lit(1)).alias("n"))


def views_by_product(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    viewed = ev.filter((F.col("event") == schema.VIEW_PRODUCT) & F.col("product").isNotNull())
    return _counts_by(viewed, "product", seconds, time_col)


def purchases_by_product(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    bought = ev.filter((F.col("event") == schema.PURCHASE) & F.col("product").isNotNull())
    return _counts_by(bought, "product", seconds, time_col)


def city_or_unknown(city: str = "city") -> Column:
    return F.coalesce(F.col(city), F.lit(schema.UNKNOWN_CITY))


def purchases_by_city(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    bought = (ev.filter(F.col("event") == schema.PURCHASE)
              .withColumn("city", city_or_unknown()))
    return _counts_by(bought, "city", seconds, time_col)


def conversion_rate(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    """``100 * PURCHASE / ADD_CART`` per window, one place, 0.0 without adds."""
    out = (_by_window(ev, seconds, time_col)
           .agg(count_if(is_event(schema.ADD_CART)).alias("add_cart"),
                count_if(is_event(schema.PURCHASE)).alias("purchases")))
    return (out
            .select("window_start", "add_cart", "purchases",
                    percent(F.col("purchases"), F.col("add_cart")).alias("conversion_pct")))


def hourly_metrics(ev: DataFrame, seconds: int = HOUR, time_col: str = "ts") -> DataFrame:
    """Flat per-window traffic, users, checkout counts and conversion."""
    out = (_by_window(ev, seconds, time_col)
           .agg(F.count(F.lit(1)).alias("total_events"),
                F.countDistinct("user_id").alias("active_users"),
                count_if(is_event(schema.ADD_CART)).alias("add_cart"),
                count_if(is_event(schema.PURCHASE)).alias("purchases"),
                count_if(is_event(schema.PAYMENT_FAILED)).alias("payment_failed")))
    return (_flatten_window(out, seconds)
            .select("window_start", "window_end", "total_events",
                    events_per_second(F.col("total_events"), seconds).alias("events_per_second"),
                    "active_users", "add_cart", "purchases", "payment_failed",
                    percent(F.col("purchases"), F.col("add_cart")).alias("conversion_pct")))


def rank_top(counts: DataFrame, part_cols: list[str], key: str, k: int,
             count_col: str = "n") -> DataFrame:
    """Keep the ``k`` highest counts per partition, ties by key ascending.

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so only ``k`` candidates per task and partition travel."""
    w = Window.partitionBy(*part_cols).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def top_products(counts: DataFrame, k: int = 5) -> DataFrame:
    return (rank_top(counts, ["window_start"], "product", k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "product", "n"))


def top_viewed_products(ev: DataFrame, k: int = 5, seconds: int = DAY,
                        time_col: str = "ts") -> DataFrame:
    """The ``k`` most viewed products of each window (a UTC day by default)."""
    return top_products(views_by_product(ev, seconds, time_col), k)


def top_purchased_products(ev: DataFrame, k: int = 5, seconds: int = DAY,
                           time_col: str = "ts") -> DataFrame:
    """The ``k`` most purchased products (in orders) of each window."""
    return top_products(purchases_by_product(ev, seconds, time_col), k)


# Dimension tags of the exploded (dimension, key) pairs.
_TYPE, _USER, _VIEW, _BUY, _CITY = "type", "user", "view", "buy", "city"


def dimension_counts(ev: DataFrame, seconds: int, time_col: str = "ts") -> DataFrame:
    """Count per ``(window, dimension, key)``: event names, users, viewed and
    purchased products and purchase cities."""
    def pair(dim: str, key: Column) -> Column:
        return F.struct(F.lit(dim).alias("dim"), key.alias("key"))

    view = is_event(schema.VIEW_PRODUCT) & F.col("product").isNotNull()
    buy = is_event(schema.PURCHASE)
    pairs = F.array_compact(F.array(
        pair(_TYPE, F.col("event")),
        pair(_USER, F.col("user_id")),
        F.when(view, pair(_VIEW, F.col("product"))),
        F.when(buy & F.col("product").isNotNull(), pair(_BUY, F.col("product"))),
        F.when(buy, pair(_CITY, city_or_unknown())),
    ))
    return (ev.select(window_start_of(time_col, seconds).alias("window_start"),
                      F.explode(pairs).alias("p"))
            .groupBy("window_start", F.col("p.dim").alias("dim"), F.col("p.key").alias("key"))
            .agg(F.count(F.lit(1)).alias("n")))


def _ranked_list(dim: str) -> Column:
    entries = F.collect_list(F.when(F.col("dim") == dim,
                                    F.struct("rank", F.col("key").alias("product"), "n")))
    return F.transform(F.array_sort(entries),
                       lambda e: F.struct(e["product"].alias("product"), e["n"].alias("n")))


def _count_map(dim: str) -> Column:
    return F.map_from_entries(F.collect_list(
        F.when(F.col("dim") == dim, F.struct("key", "n"))))


def _type_count(name: str) -> Column:
    return F.coalesce(F.sum(F.when((F.col("dim") == _TYPE) & (F.col("key") == name),
                                   F.col("n"))), F.lit(0)).cast("long")


def window_metrics(ev: DataFrame, seconds: int = 15, time_col: str = "ts",
                   k: int = 5) -> DataFrame:
    """The dashboard's full metrics record for every window.

    Columns: window_start, window_end, total_events, events_per_second,
    active_users, events_by_type (map), conversion_pct, top_viewed and
    top_purchased (ranked arrays of product and count), purchases_by_city (map).
    Extra columns add_cart, purchases and payment_failed carry the counts
    behind the alerts.
    """
    return metrics_of_counts(dimension_counts(ev, seconds, time_col), seconds, k)


def metrics_of_counts(counts: DataFrame, seconds: int, k: int = 5) -> DataFrame:
    """``window_metrics`` from the counts of ``dimension_counts``.  Counts of separate
    parts of the events can be summed first."""
    tops = rank_top(counts.filter(F.col("dim").isin(_VIEW, _BUY)), ["window_start", "dim"],
                    "key", k)
    rest = (counts.filter(F.col("dim").isin(_TYPE, _USER, _CITY))
            .withColumn("rank", F.lit(None).cast("int")))
    per_window = (tops.unionByName(rest).groupBy("window_start").agg(
        F.sum(F.when(F.col("dim") == _TYPE, F.col("n"))).cast("long").alias("total_events"),
        count_if(F.col("dim") == _USER).alias("active_users"),
        _count_map(_TYPE).alias("events_by_type"),
        _type_count(schema.ADD_CART).alias("add_cart"),
        _type_count(schema.PURCHASE).alias("purchases"),
        _type_count(schema.PAYMENT_FAILED).alias("payment_failed"),
        _ranked_list(_VIEW).alias("top_viewed"),
        _ranked_list(_BUY).alias("top_purchased"),
        _count_map(_CITY).alias("purchases_by_city"),
    ))
    return (_flatten_window(per_window, seconds)
            .select("window_start", "window_end", "total_events",
                    events_per_second(F.col("total_events"), seconds).alias("events_per_second"),
                    "active_users", "events_by_type",
                    percent(F.col("purchases"), F.col("add_cart")).alias("conversion_pct"),
                    "top_viewed", "top_purchased", "purchases_by_city",
                    "add_cart", "purchases", "payment_failed"))


WINDOW_METRICS_COLUMNS = [
    "window_start", "window_end", "total_events", "events_per_second", "active_users",
    "events_by_type", "conversion_pct", "top_viewed", "top_purchased", "purchases_by_city",
]
