"""Planning jobs: a forecast that beats last week's orders, purchases traced to their first touch,
and watermark costs by hand."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens import schema
from shoplens.operators import lateness, products, sessions
from shoplens.plans import history, planning

from tests import events as E

FORECAST_COLUMNS = [*history.COUNT_COLS, "arrival_ts", "product"]


def test_forecast_beats_the_orders_of_a_week_before(spark, small_dir):
    found = planning.demand_forecast_job(spark, small_dir).toPandas()
    orders = history.product_purchases(spark, small_dir).groupBy(
        "product", F.date_add(F.to_date("ts"), 7).alias("day")).agg(F.count("*").alias("last")).toPandas()
    both = found.merge(orders, "left", ["product", "day"]).fillna({"last": 0})
    assert len(found) == 7 * found["product"].nunique() and (found.expected >= 0).all()
    assert (both.expected - both.orders).abs().sum() <= 0.95 * (both["last"] - both.orders).abs().sum()


def test_forecast_ignores_later_arrivals(spark, small_dir):
    ev = history.usable(spark, small_dir, FORECAST_COLUMNS)
    early = ev.where(F.col("arrival_ts") < F.lit(planning.FORECAST_CUTOFF))
    with_all, with_early = (
        {(r.product, r.day): r.expected for r in products.forecast_demand(e, planning.FORECAST_CUTOFF).collect()}
        for e in (ev, early))
    assert with_all == with_early


def test_forecast_of_an_old_product_and_of_no_orders(spark):
    old = E.frame(spark, E.rows_for("U", E.parse_case("P5")))
    rows = products.forecast_demand(old, E.BASE + dt.timedelta(days=90)).collect()
    assert len(rows) == 7 and all((r.orders, r.expected) == (0, 0.0) for r in rows)
    assert products.forecast_demand(old, E.BASE).count() == 0


def test_touches_count_for_one_purchase_only(spark):
    rows = E.rows_for("U", E.parse_case("P1 V A O S P2 P3 V"))
    calendar = spark.createDataFrame([("b", E.BASE, E.BASE + dt.timedelta(seconds=2)), ("a", E.BASE, E.BASE + dt.timedelta(hours=2)),
                                      ("late", E.BASE + dt.timedelta(seconds=2), E.BASE + dt.timedelta(hours=1))], schema.CAMPAIGN_CALENDAR)
    found = products.attribute_purchases(sessions.scan_user_events(E.frame(spark, rows)), calendar).orderBy("seq").collect()
    assert [(r.seq, r.touches, r.sessions, r.campaigns) for r in found] == [(1, 0, 0, []), (6, 3, 2, ["a", "b"]), (7, 0, 0, [])]


def test_split_arrivals_carry_the_latest_time(spark):
    """Event times fall while arrivals go on: all but the first events are late, in whatever
    range of the arrival sequence they lie."""
    minute = dt.timedelta(minutes=1)
    rows = [(i, "t", E.BASE - i * minute, E.BASE + i * minute) for i in range(100)]
    ev = spark.createDataFrame(rows, "seq long, topic string, ts timestamp, arrival_ts timestamp")
    assert lateness.latest_before(ev).where("seq > 0").select("latest").distinct().count() == 1
    found = {r.delay_minutes: (r.events, r.dropped, r.damaged_windows) for r in lateness.watermark_costs(ev, [0, 10, 200]).collect()}
    assert found == {0: (100, 99, 99), 10: (100, 89, 89), 200: (100, 0, 0)}
