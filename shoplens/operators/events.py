"""Event selection: validity, replay removal, the filters and derived columns.

Filters compare columns directly (a null comparison drops the row), so
Catalyst can push them into the Parquet scan.

A landed event is usable when it names an event, a user and a parseable time.
Landing replays append blocks of rows again with the same ``seq``; such rows
are one event.  Producer re-sends carry a new ``seq`` and count separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import (
    shortest_decimal, utc_date, utc_day_of_week, utc_hour,
)

EVENT_COLUMNS = ["seq", "user_id", "ts", "event", "product", "category", "city", "price"]


def merge_events(*feeds: DataFrame) -> DataFrame:
    """Union of event feeds (the user-activity and checkout topics), keeping
    every row: identical events from two feeds both count."""
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed, allowMissingColumns=True)
    return out


def dedupe_replayed_events(ev: DataFrame) -> DataFrame:
    """One row per ``seq``.  Rows sharing a seq are identical landing replays,
    so a plain ``distinct`` removes them: a hash aggregation, no sort.

    Few events are replays, so the events are dealt out by ``seq`` first.  Otherwise
    each task that reads them would collect nearly all of its rows in memory to
    drop hardly any."""
    return ev.repartition("seq").distinct()


def usable_events(ev: DataFrame, columns: list[str] | None = None,
                  require_ts: bool = True) -> DataFrame:
    """Rows with a non-null event, user and (optionally) time, one per ``seq``.

    The null filter runs first so that it is pushed into the Parquet scan;
    ``columns`` (which must include ``seq``) are selected before the
    de-duplicating shuffle so that it only moves what the job reads.
    """
    cond = F.col("event").isNotNull() & F.col("user_id").isNotNull()
    if require_ts:
        cond = cond & F.col("ts").isNotNull()
    out = ev.filter(cond)
    if columns:
        out = out.select(*columns)
    return dedupe_replayed_events(out)


def product_views(ev: DataFrame) -> DataFrame:
    """``VIEW_PRODUCT`` events that name a product (searches excluded)."""
    return ev.filter((F.col("event") == schema.VIEW_PRODUCT) & F.col("product").isNotNull())


def product_purchases(ev: DataFrame) -> DataFrame:
    """Completed purchases that name a product."""
    return ev.filter((F.col("event") == schema.PURCHASE) & F.col("product").isNotNull())


def purchases(ev: DataFrame) -> DataFrame:
    """Every completed purchase, with or without a product."""
    return ev.filter(F.col("event") == schema.PURCHASE)


def is_tech(category: str = "category", tech_category: str = schema.TECH_CATEGORY):
    return F.coalesce(F.col(category) == F.lit(tech_category), F.lit(False))


def browse_events(ev: DataFrame, view_events=schema.BROWSE_EVENTS,
                  tech_category: str = schema.TECH_CATEGORY) -> DataFrame:
    """Events that count as views for audiences, flagged when in the tech category."""
    return (ev.filter(F.col("event").isin(*view_events))
            .withColumn("is_electronics", is_tech("category", tech_category)))


def checkout_events(ev: DataFrame) -> DataFrame:
    """Checkout attempts: completed purchases and failed payments."""
    return ev.filter(F.col("event").isin(*schema.CHECKOUT_EVENTS))


def daypart_events(ev: DataFrame, start: int | None = 22, end: int | None = 5) -> DataFrame:
    """Events whose UTC hour lies in ``[start, end)``, wrapping past midnight
    when ``start > end`` (22 to 5 keeps 22, 23 and 0 to 4).  With no range,
    every event is kept."""
    out = ev.withColumn("hour", utc_hour("ts"))
    if start is None or end is None:
        return out
    h = F.col("hour")
    keep = (h >= start) & (h < end) if start <= end else (h >= start) | (h < end)
    return out.filter(keep)


def calendar_features(ev: DataFrame) -> DataFrame:
    """Adds the UTC date, hour, ISO day of week and a weekend flag."""
    return (ev.withColumn("event_date", utc_date("ts"))
            .withColumn("hour", utc_hour("ts"))
            .withColumn("day_of_week", utc_day_of_week("ts"))
            .withColumn("is_weekend", F.col("day_of_week") >= 6))


def event_debug_lines(ev: DataFrame) -> DataFrame:
    """One debug line per event, values inserted verbatim (nulls print as null)."""
    line = F.format_string(
        "Evento{event='%s', product='%s', category='%s', city='%s', price=%s, "
        "user_id='%s', agent_type='%s', timestamp='%s'}",
        F.col("event"), F.col("product"), F.col("category"), F.col("city"),
        shortest_decimal("price"), F.col("user_id"), F.col("agent_type"),
        F.col("event_time"))
    return ev.select("seq", line.alias("line"))
