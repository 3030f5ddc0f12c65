"""Physical-plan checks: batch jobs stay in the JVM, filters and column
pruning reach the Parquet scan, and each history is read and shuffled once."""

import re

import pytest

from shoplens import schema
from shoplens.plans import audiences, history, messages, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")

BATCH_JOBS = [history.hourly_metrics, history.window_metrics, history.top_viewed_products,
              audiences.classify_audiences, messages.decode_events, reports.compare_campaigns,
              reports.period_summary]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_have_no_python(spark, tiny_dir, job):
    text = plan_text(job(spark, tiny_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_and_pruning_reach_the_scan(spark, tiny_dir):
    df = history.product_views(spark, tiny_dir)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan parquet" in line][0]
    assert "IsNotNull(event)" in scan and "EqualTo(event,VIEW_PRODUCT)" in scan
    read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert "agent_id" not in read and "company" not in read


def test_hourly_metrics_reads_only_needed_columns(spark, tiny_dir):
    text = plan_text(history.hourly_metrics(spark, tiny_dir))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    names = {f.split("#")[0] for f in read.split(",")}
    assert names == {"seq", "ts", "user_id", "event"}


@pytest.mark.parametrize("job, columns", [
    (audiences.classify_audiences,
     {"seq", "user_id", "ts", "event", "category", "price", "event_time", "agent_type"}),
    (audiences.session_cart_adds, {"seq", "user_id", "ts", "event"}),
], ids=["classify_audiences", "session_cart_adds"])
def test_session_jobs_read_and_shuffle_events_once(spark, small_dir, job, columns):
    text = plan_text(job(spark, small_dir))
    final = text.split("== Initial Plan ==")[0]
    reads = re.findall(r"FileScan parquet \[([^\]]*)\]", final)
    assert len(reads) == 1 and "ExistingRDD" not in final
    assert {c.split("#")[0] for c in reads[0].split(",")} == columns
    assert len(re.findall(r"Exchange hashpartitioning", final)) == 1


@pytest.mark.parametrize("job", [reports.metric_trends, reports.compare_campaigns],
                         ids=["metric_trends", "compare_campaigns"])
def test_reports_read_events_once_with_four_columns(spark, tiny_dir, job):
    reads = [{c.split("#")[0] for c in r.split(",")} for r in re.findall(
        r"FileScan parquet \[([^\]]*)\]", plan_text(job(spark, tiny_dir)))]
    assert [r for r in reads if "seq" in r] == [{"seq", "ts", "user_id", "event"}]


def test_replay_removal_collects_no_events_before_the_shuffle(spark, tiny_dir):
    text = plan_text(history.event_debug_lines(spark, tiny_dir))
    assert text.count("Exchange") == 1
    above, below = text.split("Exchange")
    assert "HashAggregate" in above and "Aggregate" not in below


def test_routed_history_shuffles_only_what_messages_hold(spark, tiny_dir):
    text = plan_text(messages.routed_history(spark, tiny_dir))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    names = {f.split("#")[0] for f in read.split(",")}
    assert names == {"seq", "event_time", *schema.WIRE_FIELDS} - {"timestamp"}
