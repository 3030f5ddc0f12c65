"""Jobs without reference SQL, checked against brute force, round trips or
their stated error bounds."""

import datetime as dt
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.operators import events, sessions
from shoplens.plans import history, reports

from tests import events as E


def _debug_line(r) -> str:
    def q(v):
        return "null" if v is None else v
    price = "null" if r.price is None else repr(float(r.price))
    return (f"Evento{{event='{q(r.event)}', product='{q(r.product)}', "
            f"category='{q(r.category)}', city='{q(r.city)}', price={price}, "
            f"user_id='{q(r.user_id)}', agent_type='{q(r.agent_type)}', "
            f"timestamp='{q(r.event_time)}'}}")


def test_event_debug_lines_match_plain_formatting(spark):
    evs = [dict(event="VIEW_PRODUCT", category="Electronics", price=248.75),
           dict(event="LOGIN", category=None, price=None),
           dict(event="PURCHASE", category="Furniture", price=39.0),
           dict(event="PURCHASE", category="Furniture", price=1e7),
           dict(event="ADD_CART", category="Furniture", price=0.1 + 0.2)]
    rows = E.rows_for("U'1", evs)
    df = E.frame(spark, rows)
    got = {r.seq: r.line for r in events.event_debug_lines(df).collect()}
    for r in df.collect():
        assert got[r.seq] == _debug_line(r)


def test_approx_active_users_within_bound(spark, small_dir):
    est = {r.window_start: r.active_users_est
           for r in reports.approx_active_users(spark, small_dir).collect()}
    exact = (history.metric_events(spark, small_dir)
             .groupBy(F.window("ts", "1 day").start.alias("d"))
             .agg(F.countDistinct("user_id").alias("n")).collect())
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r.d] - r.n) <= 0.05 * r.n


def test_approx_top_viewed_within_bound(spark, small_dir):
    got = reports.approx_top_viewed(spark, small_dir).collect()
    counts = (events.product_views(history.usable(spark, small_dir))
              .groupBy(F.window("ts", "1 day").start.alias("d"), "product").count().toPandas())
    by_day = {d: g.set_index("product")["count"] for d, g in counts.groupby("d")}
    per_day = {}
    for r in got:
        per_day.setdefault(r.window_start, []).append(r)
    assert set(per_day) == set(by_day)
    for d, rows in per_day.items():
        true = by_day[d].sort_values(ascending=False)
        kth = true.iloc[min(5, len(true)) - 1]
        assert len(rows) == min(5, len(true))
        assert len({r.product for r in rows}) == len(rows)
        for r in rows:
            assert true[r.product] >= 0.98 * kth
            assert abs(r.n - true[r.product]) <= 0.02 * true[r.product]
        ns = [r.n for r in sorted(rows, key=lambda r: r.rank)]
        assert ns == sorted(ns, reverse=True)
