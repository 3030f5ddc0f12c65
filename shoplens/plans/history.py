"""Jobs over the landed event history: selections, window metrics, rankings
and alerts.  Windows are hourly unless stated, top lists are per UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import alerts, events, metrics
from shoplens.sources.tables import read_shop_events

EVENT_COLS = events.EVENT_COLUMNS
# Columns that counts of events and shoppers read, and those of the full metrics.
COUNT_COLS = ["seq", "ts", "user_id", "event"]
METRIC_COLS = [*COUNT_COLS, "product", "city"]


def usable(spark: SparkSession, data_dir: str, columns: list[str] | None = None
           ) -> DataFrame:
    """Usable events (event, user and time present), one row per ``seq``,
    restricted to ``columns`` (the event columns by default)."""
    return events.usable_events(read_shop_events(spark, data_dir), columns or EVENT_COLS)


def metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable events restricted to the columns the window metrics read."""
    return usable(spark, data_dir, METRIC_COLS)


def dedupe_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed history with landing replays removed: one row per seq."""
    return events.dedupe_replayed_events(read_shop_events(spark, data_dir))


def product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIEW_PRODUCT events that name a product (searches excluded)."""
    return events.product_views(usable(spark, data_dir)).select(*EVENT_COLS)


def product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed purchases that name a product."""
    return events.product_purchases(usable(spark, data_dir)).select(*EVENT_COLS)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed purchase, with or without a product."""
    return events.purchases(usable(spark, data_dir)).select(*EVENT_COLS)


def browse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and product views, flagged when in the Electronics category."""
    return (events.browse_events(usable(spark, data_dir))
            .select("seq", "user_id", "ts", "event", "product", "category", "is_electronics"))


def checkout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout attempts: completed purchases and failed payments."""
    return (events.checkout_events(usable(spark, data_dir))
            .select("seq", "user_id", "ts", "event", "product", "city", "price"))


def daypart_events(spark: SparkSession, data_dir: str, start: int = 22,
                   end: int = 5) -> DataFrame:
    """Events whose UTC hour lies in a daypart that may wrap past midnight."""
    return (events.daypart_events(usable(spark, data_dir, COUNT_COLS), start, end)
            .select("seq", "user_id", "ts", "event", "hour"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its UTC date, hour, ISO day of week and weekend flag."""
    return (events.calendar_features(usable(spark, data_dir, COUNT_COLS))
            .select("seq", "user_id", "ts", "event", "event_date", "hour", "day_of_week",
                    "is_weekend"))


def event_debug_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One debug text line per landed event."""
    ev = read_shop_events(spark, data_dir).select(
        "seq", "event", "product", "category", "city", "price", "user_id", "agent_type",
        "event_time")
    return events.event_debug_lines(events.dedupe_replayed_events(ev))


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events per hourly window, unknown event names included."""
    return metrics.event_totals(usable(spark, data_dir, COUNT_COLS))


def event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second per hourly window, rounded to two places."""
    return metrics.event_rate(usable(spark, data_dir, COUNT_COLS))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct shoppers per hourly window."""
    return metrics.active_users(usable(spark, data_dir, COUNT_COLS))


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per exact event name per hourly window."""
    return metrics.events_by_type(usable(spark, data_dir, COUNT_COLS))


def views_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product views per product per hourly window."""
    return metrics.views_by_product(metric_events(spark, data_dir))


def purchases_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed purchases (orders) per product per hourly window."""
    return metrics.purchases_by_product(metric_events(spark, data_dir))


def purchases_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed purchases per city per hourly window (null city as UNKNOWN)."""
    return metrics.purchases_by_city(metric_events(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases over cart adds per hourly window, as a percentage."""
    return metrics.conversion_rate(usable(spark, data_dir, COUNT_COLS))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat hourly traffic, shoppers, checkout counts and conversion."""
    return metrics.hourly_metrics(usable(spark, data_dir, COUNT_COLS))


def window_metrics(spark: SparkSession, data_dir: str, seconds: int = 15) -> DataFrame:
    """The dashboard's metrics record for every 15-second event-time window."""
    return (metrics.window_metrics(metric_events(spark, data_dir), seconds)
            .select(*metrics.WINDOW_METRICS_COLUMNS))


def top_viewed_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most viewed products of each UTC day."""
    return metrics.top_viewed_products(metric_events(spark, data_dir), k)


def top_purchased_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most purchased products of each UTC day."""
    return metrics.top_purchased_products(metric_events(spark, data_dir), k)


def low_conversion_alerts(spark: SparkSession, data_dir: str, below: float = 20.0
                          ) -> DataFrame:
    """Hourly windows whose rounded conversion is under the threshold while carts were filled."""
    return alerts.low_conversion_alerts(hourly_metrics(spark, data_dir), below)


def payment_failure_alerts(spark: SparkSession, data_dir: str, ratio: float = 0.3
                           ) -> DataFrame:
    """Hourly windows where failed payments reach the ratio of successful purchases."""
    return alerts.payment_failure_alerts(hourly_metrics(spark, data_dir), ratio)


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert that fires per hourly window, with the numbers behind it."""
    return alerts.window_alerts(hourly_metrics(spark, data_dir))
