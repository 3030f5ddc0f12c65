"""Report jobs over the event history: trends, campaigns, period summary,
user lists, approximate daily counts, and incremental state and metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import audiences, calibration, crawlers, intent, metrics, reports, sessions
from shoplens.plans import history
from shoplens.plans.audiences import SCAN_COLS, scanned, session_events
from shoplens.session import scratch_path, written
from shoplens.sources.tables import read_campaign_calendar, read_shop_events

UTC = dt.timezone.utc
HIGH_INTENT_AS_OF = dt.datetime(2026, 3, 29, tzinfo=UTC)
INTENT_CUTOFF = dt.datetime(2026, 3, 23, tzinfo=UTC)
RESUME_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=UTC)


def metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics with the change from the previous hour."""
    return reports.metric_trends(history.hourly_metrics(spark, data_dir))


def compare_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, shoppers and conversion per campaign against the baseline."""
    return reports.compare_campaigns(history.usable(spark, data_dir, history.COUNT_COLS),
                                     read_campaign_calendar(spark, data_dir))


def campaign_product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of purchases per campaign against the baseline."""
    return reports.campaign_product_lift(history.usable(spark, data_dir, [*history.COUNT_COLS, "product"]),
                                         read_campaign_calendar(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of whole-history totals, top purchased products and city shares."""
    return reports.period_summary(history.metric_events(spark, data_dir))


def high_intent_users(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime = HIGH_INTENT_AS_OF, minutes: int = 360
                      ) -> DataFrame:
    """Shoppers who added to cart and did not buy in the minutes before as_of."""
    return reports.high_intent_users(history.usable(spark, data_dir, history.COUNT_COLS), as_of, minutes)


def frequent_in_window(spark: SparkSession, data_dir: str, min_purchases: int = 3
                       ) -> DataFrame:
    """Shoppers with at least min_purchases purchases within one UTC day."""
    return reports.frequent_in_window(history.usable(spark, data_dir, history.COUNT_COLS), min_purchases)


def open_sessions_at_risk(spark: SparkSession, data_dir: str, min_views: int = 5
                          ) -> DataFrame:
    """Shoppers whose unclosed session has many views and no cart add."""
    return reports.open_sessions_at_risk(
        sessions.session_summaries(scanned(spark, data_dir)), min_views)


def profile_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each shopper profile really behaves: chances, ranges and starting hours of its sessions."""
    return calibration.profile_calibration(scanned(spark, data_dir))


def scenario_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each campaign changes: multipliers against the time outside all campaigns."""
    return calibration.scenario_calibration(scanned(spark, data_dir), read_campaign_calendar(spark, data_dir))


def train_purchase_intent(spark: SparkSession, data_dir: str, model_path: str,
                          cutoff: dt.datetime = INTENT_CUTOFF) -> None:
    """Learns from the events before ``cutoff`` and saves the model to a new folder."""
    past = session_events(spark, data_dir).where(F.col("ts") < F.lit(cutoff))
    known = written(intent.open_sessions(sessions.scan_user_events(past)), "intent_sessions")
    intent.train_intent(known).save(model_path)


def purchase_intent_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = INTENT_CUTOFF,
                        model_path: str | None = None) -> DataFrame:
    """The chance that each session since ``cutoff`` ends in a purchase, judged before its
    checkout or logout.  Without the folder of a saved model, one is trained and saved first."""
    found = intent.open_sessions(scanned(spark, data_dir))
    if model_path is None:
        # A session closed before the cutoff has no later events, so one scan serves both.
        found, model_path = written(found, "intent_sessions"), scratch_path(spark, "intent_model")
        intent.train_intent(found.where(F.col("closed") < F.lit(cutoff))).save(model_path)
    return intent.score_intent(PipelineModel.load(model_path), found.where(F.col("ts") >= F.lit(cutoff)))


def crawler_detection_job(spark: SparkSession, data_dir: str, clean_path: str | None = None) -> DataFrame:
    """Finds accounts that are active for a day without a real pause, and writes the history
    without them to ``clean_path`` (a new folder), so that they distort no metrics."""
    found = written(crawlers.sleepless_stretches(history.usable(spark, data_dir, history.COUNT_COLS)), "crawlers")
    (read_shop_events(spark, data_dir).join(found.select("user_id").distinct(), "user_id", "left_anti")
     .write.parquet(clean_path or scratch_path(spark, "clean_history")))
    return found


def approx_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct shoppers per UTC day with a HyperLogLog++ sketch of
    relative standard deviation ``rsd``: memory per day is fixed, whatever
    the number of shoppers."""
    ev = read_shop_events(spark, data_dir).filter(
        F.col("event").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return (ev.groupBy(metrics.window_start_of("ts", metrics.DAY).alias("window_start"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double")
                 .alias("active_users_est")))


# Arrival-order state ----------------------------------------------------------


def arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a name and a user (time may be missing), for arrival order."""
    ev = read_shop_events(spark, data_dir)
    return (ev.filter(F.col("event").isNotNull() & F.col("user_id").isNotNull())
            .select(*SCAN_COLS, "arrival_ts"))


def state_after(ev: DataFrame, initial_state: DataFrame | None = None) -> DataFrame:
    """Each user's classifier state after applying ev in arrival order."""
    scan = sessions.scan_user_events(ev, order=sessions.ARRIVAL_ORDER,
                                     initial_state=initial_state)
    return sessions.user_state(sessions.session_summaries(scan, initial_state=initial_state))


def user_state_snapshot(spark: SparkSession, data_dir: str, out_path: str | None = None
                        ) -> DataFrame:
    """Per-shopper classifier state after every event in arrival order, written
    as the state table that audience classification resumes from."""
    out_path = out_path or scratch_path(spark, "user_state")
    state_after(arrival_events(spark, data_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def resume_audiences(spark: SparkSession, new_events: DataFrame, state_path: str,
                     new_state_path: str) -> DataFrame:
    """Label the logouts among ``new_events`` starting from the saved state at
    ``state_path``, and write the merged state table to ``new_state_path``:
    users with new events get their new state, all others keep theirs."""
    saved = spark.read.parquet(state_path)
    scan = sessions.scan_user_events(new_events, order=sessions.ARRIVAL_ORDER,
                                     initial_state=saved)
    summ = sessions.session_summaries(scan, initial_state=saved)
    updated = sessions.user_state(summ)
    kept = saved.join(updated.select("user_id"), "user_id", "left_anti")
    kept.unionByName(updated).write.parquet(new_state_path)
    return audiences.classify_audiences(sessions.session_features(summ))


def incremental_audiences(spark: SparkSession, data_dir: str,
                          cutoff: dt.datetime = RESUME_CUTOFF,
                          new_state_path: str | None = None) -> DataFrame:
    """Resume audience classification at ``cutoff``: the state saved from
    events that arrived before it, then the events that arrived after.  The merged
    state goes to ``new_state_path``, from which ``resume_audiences`` can go on."""
    ev = arrival_events(spark, data_dir)
    state_path = scratch_path(spark, "user_state")
    state_after(ev.filter(F.col("arrival_ts") < F.lit(cutoff)).drop("arrival_ts")) \
        .write.parquet(state_path)
    later = ev.filter(F.col("arrival_ts") >= F.lit(cutoff)).drop("arrival_ts")
    return resume_audiences(spark, later, state_path,
                            new_state_path or scratch_path(spark, "user_state"))


def _hour_key(c: str = "window_start"):
    return F.date_format(F.to_utc_timestamp(F.col(c), F.current_timezone()), "yyyy-MM-dd-HH")


def write_hourly(m: DataFrame, path: str, replace_hours: bool = True) -> None:
    """Write hourly metrics partitioned by hour.  With ``replace_hours`` only
    the hours present in ``m`` are replaced (dynamic partition overwrite);
    otherwise a new table is written."""
    # One file per hour partition: group each hour's rows into one task.
    w = m.withColumn("hour", _hour_key()).repartition("hour").write.partitionBy("hour")
    if replace_hours:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode("errorifexists")
    w.parquet(path)


def upsert_hourly(history_events: DataFrame, new_events: DataFrame, path: str) -> None:
    """Recompute the hours that ``new_events`` touch from all events of those
    hours and rewrite just those partitions of the table at ``path``."""
    hour = metrics.window_start_of("ts", 3600)
    touched = new_events.select(hour.alias("window_start")).distinct()
    first, last = new_events.agg(F.min(hour), F.max(hour)).first()
    if first is None:
        return
    near = history_events.filter((F.col("ts") >= F.lit(first))
                                 & (F.col("ts") < F.lit(last + dt.timedelta(hours=1))))
    in_touched = (near.unionByName(new_events).withColumn("window_start", hour)
                  .join(touched, "window_start", "left_semi").drop("window_start"))
    write_hourly(metrics.hourly_metrics(in_touched), path)


def upsert_hourly_metrics(spark: SparkSession, data_dir: str,
                          cutoff: dt.datetime = RESUME_CUTOFF) -> DataFrame:
    """Build the hourly table from arrivals before ``cutoff``, then merge the
    later arrivals into it by hour; returns the table after the merge."""
    raw = read_shop_events(spark, data_dir)
    early = history.events.usable_events(raw.filter(F.col("arrival_ts") < F.lit(cutoff)), history.COUNT_COLS)
    late = history.events.usable_events(raw.filter(F.col("arrival_ts") >= F.lit(cutoff)), history.COUNT_COLS)
    path = scratch_path(spark, "hourly_metrics")
    write_hourly(metrics.hourly_metrics(early), path, replace_hours=False)
    upsert_hourly(early, late, path)
    return spark.read.parquet(path).drop("hour")


def approx_top_viewed(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most viewed products per UTC day.  Products are counted with
    partial aggregation, in memory bounded by spilling and not by dropping
    products: a frequent-items sketch loses its way when many products of a
    large catalogue have near-equal counts."""
    views = history.events.product_views(history.usable(spark, data_dir, ["seq", "ts", "user_id", "event", "product"]))
    counts = views.groupBy(metrics.window_start_of("ts", metrics.DAY).alias("window_start"), "product").agg(
        F.count("*").cast("double").alias("n"))
    ranked = Window.partitionBy("window_start").orderBy(F.desc("n"), "product")
    return (counts.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "product", "n"))
