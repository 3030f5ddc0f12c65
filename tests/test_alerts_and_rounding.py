"""Window conversion and alert rules on hand-made window counts."""

import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import percent, round_half_up
from shoplens.operators import alerts

# adds, purchases, failed, conversion, low-conversion fires, payment alert fires
WINDOWS = [
    (0, 2, 0, 0.0, False, False),
    (5, 0, 0, 0.0, True, False),
    (5, 1, 0, 20.0, False, False),
    (501, 100, 0, 20.0, False, False),
    (16, 1, 0, 6.3, True, False),
    (1, 3, 0, 300.0, False, False),
    (20, 10, 3, 50.0, False, True),
    (20, 10, 2, 50.0, False, False),
    (0, 0, 1, 0.0, False, True),
    (10, 1, 1, 10.0, True, True),
]


def test_window_alert_cases(spark):
    rows = [(i, a, p, f) for i, (a, p, f, *_rest) in enumerate(WINDOWS)]
    m = (spark.createDataFrame(rows, "window_start long, add_cart long, purchases long, "
                                     "payment_failed long")
         .withColumn("conversion_pct", percent(F.col("purchases"), F.col("add_cart"))))
    conv = {r.window_start: r.conversion_pct for r in m.collect()}
    fired = {(r.window_start, r.alert) for r in alerts.window_alerts(m).collect()}
    for i, (_a, _p, _f, c, low, pay) in enumerate(WINDOWS):
        assert conv[i] == pytest.approx(c)
        assert ((i, alerts.LOW_CONVERSION) in fired) == low, i
        assert ((i, alerts.PAYMENT_FAILURES) in fired) == pay, i


def test_rounding_multiplies_in_binary_first(spark):
    row = spark.range(1).select(round_half_up(F.lit(1.005), 2).alias("a"),
                                round_half_up(F.lit(7.4), 2).alias("b"),
                                round_half_up(F.lit(128 / 15), 2).alias("c")).first()
    assert (row.a, row.b, row.c) == (1.0, 7.4, 8.53)


def test_dashboard_alert_messages(spark):
    recs = spark.createDataFrame(
        [(0, 1, 15.0, {"ADD_CART": 20, "PURCHASE": 3, "PAYMENT_FAILED": 2}),
         (0, 2, 12.5, {"ADD_CART": 8, "PURCHASE": 1}),
         (0, 3, 50.0, {"PURCHASE": 10, "PAYMENT_FAILED": 2})],
        "msg_partition int, msg_offset long, conversion_pct double, "
        "events_by_type map<string,bigint>")
    out = {(r.msg_offset, r.alert): r.message for r in alerts.record_alerts(recs).collect()}
    assert out == {
        (1, "low_conversion"): "Conversión baja: 15% de los carritos terminan en compra.",
        (1, "payment_failures"): "Alta tasa de pagos rechazados: 2 fallidos vs 3 exitosos.",
        (2, "low_conversion"): "Conversión baja: 12.5% de los carritos terminan en compra.",
    }


def test_conversion_multiplies_before_dividing(spark):
    """100 * 46 / 160 is exactly 28.75 and rounds to 28.8; dividing first
    would give a value just under 28.75."""
    row = spark.range(1).select(percent(F.lit(46), F.lit(160)).alias("c")).first()
    assert row.c == 28.8
