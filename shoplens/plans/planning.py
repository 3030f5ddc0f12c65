"""Jobs that plan ahead: stock, recommendations, credit for campaigns, and the delay of a stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import lateness, products, sessions
from shoplens.plans import history
from shoplens.sources.tables import read_campaign_calendar

FORECAST_CUTOFF = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


def demand_forecast_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FORECAST_CUTOFF) -> DataFrame:
    """Orders expected of each product on each of the seven days from ``cutoff``, beside the real ones."""
    return products.forecast_demand(
        history.usable(spark, data_dir, [*history.COUNT_COLS, "arrival_ts", "product"]), cutoff)


def product_recommendations_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each shopper that shoppers with the same wishes also wanted."""
    return products.recommend_products(history.usable(spark, data_dir, [*history.COUNT_COLS, "product"]), k)


def purchase_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the interest that led to it and the campaigns that ran when it began."""
    ev = history.usable(spark, data_dir, [*history.COUNT_COLS, "product"])
    return products.attribute_purchases(sessions.scan_user_events(ev), read_campaign_calendar(spark, data_dir))


def watermark_planning_job(spark: SparkSession, data_dir: str, delays: Sequence[int] = (0, 1, 10, 60, 360)) -> DataFrame:
    """Events and 15-second windows that each watermark delay (minutes) would lose."""
    return lateness.watermark_costs(history.usable(spark, data_dir, [*history.COUNT_COLS, "topic", "arrival_ts"])
                                    .select("seq", "topic", "ts", "arrival_ts"), delays)
