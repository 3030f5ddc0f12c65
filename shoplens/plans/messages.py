"""Jobs over raw topic records: decoding and quarantine of input messages,
encoding of results, parsing of output records and the dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import wire
from shoplens.operators import alerts, events, metrics
from shoplens.plans import audiences as audience_jobs
from shoplens.plans.history import metric_events
from shoplens.session import scratch_path
from shoplens.sources import messages
from shoplens.sources.tables import (
    read_event_messages, read_result_messages, read_shop_events,
)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input record decoded, with a ``valid`` flag instead of dropping."""
    return messages.decode_events(read_event_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input records that landing rejects, with the first failing reason."""
    return messages.quarantine_bad_messages(read_event_messages(spark, data_dir))


def parse_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed metrics records read back from the metrics topic."""
    return (messages.parse_metric_records(read_result_messages(spark, data_dir))
            .drop("msg_ts"))


def parse_audience_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed audience records, with their label list, from the audience topic."""
    return (messages.parse_audience_records(read_result_messages(spark, data_dir))
            .drop("msg_ts"))


def encode_metrics(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    """Hourly window metrics as wire metrics records."""
    m = metrics.window_metrics(metric_events(spark, data_dir), seconds)
    return m.select("window_start", wire.encode_metrics_row().alias("value"))


def encode_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled closed session as a wire audience record."""
    aud = audience_jobs.classify_audiences(spark, data_dir)
    return aud.select("seq", "user_id",
                      wire.encode_audience(F.col("user_id"), F.col("agent_type"),
                                           F.col("audiencias"), F.col("timestamp"))
                      .alias("value"))


def route_events(ev: DataFrame) -> DataFrame:
    """Landed events as keyed wire messages on their topic."""
    return ev.select("seq", wire.route_topic().alias("topic"),
                     F.col("user_id").alias("msg_key"), wire.encode_event().alias("value"))


def routed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole landed history as keyed messages, one per ``seq``.  Columns that no
    message holds are dropped before the events are shuffled to remove replays."""
    ev = read_shop_events(spark, data_dir).drop("topic", "arrival_ts", "ts")
    return route_events(events.dedupe_replayed_events(ev))


def write_topic_files(msgs: DataFrame, path: str) -> None:
    """Append messages to a folder with one sub-folder per topic."""
    msgs.write.mode("append").partitionBy("topic").parquet(path)


def event_router_job(spark: SparkSession, data_dir: str, out_path: str | None = None
                     ) -> DataFrame:
    """Encode every landed event (one per ``seq``) and write it to its topic.

    Without a Kafka connector the topics are sub-folders of ``out_path``;
    the written messages are read back and returned."""
    out_path = out_path or scratch_path(spark, "event_router")
    write_topic_files(routed_history(spark, data_dir), out_path)
    return spark.read.parquet(out_path).select("seq", "topic", "msg_key", "value")


def dashboard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's alert rules on each metrics record read back."""
    return alerts.record_alerts(parse_metric_records(spark, data_dir))


def recent_audiences(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The ``n`` newest audience records received, newest first."""
    recs = messages.parse_audience_records(read_result_messages(spark, data_dir))
    order = [F.col("msg_ts").desc(), F.col("msg_partition").desc(),
             F.col("msg_offset").desc()]
    newest = recs.orderBy(*order).limit(n)
    return newest.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "msg_partition", "msg_offset", "user_id", "agent_type", "audiencias")


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest metrics record (by emission time, then broker time and offset)."""
    recs = messages.parse_metric_records(read_result_messages(spark, data_dir))
    return (recs.filter(F.col("emitted_at").isNotNull())
            .orderBy(F.col("emitted_at").desc(), F.col("msg_ts").desc(),
                     F.col("msg_offset").desc())
            .limit(1).drop("msg_ts"))
