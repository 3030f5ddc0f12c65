"""The purchase model on sessions it has not seen, and campaign rates with awkward periods."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.operators import calibration, sessions
from shoplens.plans import reports
from shoplens.session import scratch_path

from tests import events as E


def test_purchase_intent_scans_the_history_once(spark, small_dir, monkeypatch):
    scans, scan = [], sessions.scan_user_events
    monkeypatch.setattr(sessions, "scan_user_events", lambda *a, **k: scans.append(1) or scan(*a, **k))
    model = scratch_path(spark, "test-intent")
    found = {r[:2]: r.p for r in reports.purchase_intent_job(spark, small_dir).select("user_id", "session_no", "p").collect()}
    assert len(scans) == 1
    reports.train_purchase_intent(spark, small_dir, model)  # from the events before the cutoff alone
    apart = {r[:2]: r.p for r in reports.purchase_intent_job(spark, small_dir, model_path=model)
             .select("user_id", "session_no", "p").collect()}
    assert found.keys() == apart.keys() and max(abs(found[k] - apart[k]) for k in found) < 1e-6


def test_purchase_intent_ranks_unseen_sessions(spark, small_dir):
    model = scratch_path(spark, "test-intent")
    reports.train_purchase_intent(spark, small_dir, model)
    found = reports.purchase_intent_job(spark, small_dir, model_path=model).withColumn(
        "label", F.col("bought").cast("double")).persist()
    n, share, chance = found.agg(F.count("*"), F.avg("label"), F.avg("p")).first()
    assert n > 1000 and abs(share - chance) < 0.05
    assert BinaryClassificationEvaluator(rawPredictionCol="p").evaluate(found) > 0.78


def test_the_event_that_ends_a_session_does_not_change_its_inputs(spark):
    from shoplens.operators.intent import open_sessions
    rows = []
    for end in "P100", "O", "F20", "P100 A A O":
        rows += E.rows_for(f"U{end}", E.parse_case(f"I A O I V E A {end}"), start_seq=len(rows) + 1)
    rows += E.rows_for("none", E.parse_case("O P5 O"), start_seq=900)
    found = open_sessions(sessions.scan_user_events(E.frame(spark, rows))).where("session_no = 1").collect()
    assert len(found) == 4 and {r.bought for r in found} == {True, False}
    assert len({tuple(v for k, v in r.asDict().items() if k not in ("user_id", "bought", "closed")) for r in found}) == 1


def test_campaign_hours_with_overlapping_and_distant_periods(spark):
    """Ten sessions over ten hours; the campaign covers the hours 2 to 5 with two periods, and
    the time before the data, which does not count."""
    hour = dt.timedelta(hours=1)
    rows = []
    for i in range(11):
        rows += E.rows_for(f"U{i}", E.parse_case("V"), start_seq=i, start=E.BASE + i * hour)
    periods = [(2, 4), (3, 5), (-50, -20), (20, 90)]
    calendar = spark.createDataFrame([("sale", E.BASE + a * hour, E.BASE + b * hour) for a, b in periods], schema.CAMPAIGN_CALENDAR)
    one, = calibration.scenario_calibration(sessions.scan_user_events(E.frame(spark, rows)), calendar).collect()
    assert (one.campaign, one.sessions) == ("sale", 3)
    assert one.frequency_mult == pytest.approx((3 / 3) / (8 / 7))
    assert one.purchase_mult is None and one.value_mult is None and dict(one.category_mult) == {"Furniture": 1.0}
