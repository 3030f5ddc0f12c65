"""Values that only look like valid records (all made up for these tests)."""

from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import shortest_decimal
from shoplens.operators.alerts import record_alerts
from shoplens.operators.crawlers import sleepless_stretches

from tests import events as E


def test_missing_conversion_reads_as_zero(spark):
    record = spark.createDataFrame([(0, 1, {"ADD_CART": 5}, None)],
                                   "msg_partition int, msg_offset long, events_by_type map<string,long>, conversion_pct double")
    alerts = record_alerts(record).filter(F.col("message").contains(" 0%")).collect()
    assert len(alerts) == 1


def test_decimal_text_reads_back_as_the_same_number(spark):
    expected = {1e-19: "0.0000000000000000001", -1.25e-5: "-0.0000125", 1e21: "1000000000000000000000.0", 12345678.5: "12345678.5",
                1.5e7: "15000000.0", 248.75: "248.75", 39.0: "39.0", 0.0: "0.0", 1.7976931348623157e308: None}
    rows = spark.createDataFrame([(x,) for x in expected], "x double").select("x", shortest_decimal("x").alias("text")).collect()
    for r in rows:
        assert float(r.text) == r.x and "E" not in r.text
        assert expected[r.x] in (None, r.text)


def test_only_accounts_without_a_pause_are_crawlers(spark):
    hourly = E.rows_for("BOT", E.parse_case("V " * 30), step_seconds=3600)
    shopper = E.rows_for("ANN", E.parse_case("V " * 30), start_seq=100, step_seconds=14_400)
    found = sleepless_stretches(E.frame(spark, hourly + shopper)).collect()
    assert [(r.user_id, r.events) for r in found] == [("BOT", 30)]
