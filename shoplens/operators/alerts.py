"""Threshold alerts on window metrics.  No memory between windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import count_of, shortest_decimal, trim_point_zero

LOW_CONVERSION = "low_conversion"
PAYMENT_FAILURES = "payment_failures"


def low_conversion_rule(below: float = 20.0, conversion: str = "conversion_pct",
                        add_cart: str = "add_cart") -> Column:
    """The displayed (rounded) conversion is under ``below`` and carts were filled."""
    return (F.col(add_cart) > 0) & (F.col(conversion) < F.lit(float(below)))


def payment_failure_rule(ratio: float = 0.3, failed: str = "payment_failed",
                         purchases: str = "purchases") -> Column:
    """Failed payments reach ``ratio`` of successful purchases (not attempts)."""
    return (F.col(failed) > 0) & (F.col(failed).cast("double")
                                  >= F.col(purchases).cast("double") * F.lit(float(ratio)))


def low_conversion_alerts(m: DataFrame, below: float = 20.0) -> DataFrame:
    return (m.filter(low_conversion_rule(below))
            .select("window_start", "add_cart", "purchases", "conversion_pct"))


def payment_failure_alerts(m: DataFrame, ratio: float = 0.3) -> DataFrame:
    return (m.filter(payment_failure_rule(ratio))
            .select("window_start", "purchases", "payment_failed"))


def fired_alerts(below: float = 20.0, ratio: float = 0.3, **cols) -> Column:
    """Names of the alerts that fire, zero to two."""
    return F.array_compact(F.array(
        F.when(F.coalesce(low_conversion_rule(below), F.lit(False)), F.lit(LOW_CONVERSION)),
        F.when(F.coalesce(payment_failure_rule(ratio), F.lit(False)), F.lit(PAYMENT_FAILURES)),
    ))


def window_alerts(m: DataFrame, below: float = 20.0, ratio: float = 0.3) -> DataFrame:
    """One row per window and alert that fires, with the numbers behind it."""
    return (m.select("*", F.explode(fired_alerts(below, ratio)).alias("alert"))
            .select("window_start", "alert", "add_cart", "purchases", "payment_failed",
                    "conversion_pct"))


def record_alerts(records: DataFrame, below: float = 20.0, ratio: float = 0.3) -> DataFrame:
    """Alerts on metrics records read back from the metrics topic, with the
    dashboard's message text.  Counts come from the ``events_by_type`` map,
    where a missing entry reads as 0, as does a missing conversion."""
    with_counts = (records
                   .withColumn("conversion_pct", F.coalesce("conversion_pct", F.lit(0.0)))
                   .withColumn("add_cart", count_of("events_by_type", "ADD_CART"))
                   .withColumn("purchases", count_of("events_by_type", "PURCHASE"))
                   .withColumn("payment_failed", count_of("events_by_type", "PAYMENT_FAILED")))
    fired = with_counts.select("*", F.explode(fired_alerts(below, ratio)).alias("alert"))
    conversion_text = trim_point_zero(shortest_decimal("conversion_pct"))
    message = (F.when(F.col("alert") == LOW_CONVERSION,
                      F.format_string("Conversión baja: %s%% de los carritos terminan en compra.",
                                      conversion_text))
               .otherwise(F.format_string(
                   "Alta tasa de pagos rechazados: %d fallidos vs %d exitosos.",
                   F.col("payment_failed"), F.col("purchases"))))
    return fired.select("msg_partition", "msg_offset", "alert", message.alias("message"))
