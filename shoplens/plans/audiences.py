"""Jobs that rebuild sessions from the event history and label audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions import wire
from shoplens.operators import audiences, memberships, sessions
from shoplens.session import scratch_path, written
from shoplens.sources.tables import read_shop_events
from shoplens.streaming.batch_log import publish

# Columns the session scan and its consumers read; anything else stays out of
# the shuffle.
SCAN_COLS = ["seq", "user_id", "ts", "event", "category", "price", "event_time",
             "agent_type"]


def session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a name, a user and a time, columns pruned for the scan."""
    ev = read_shop_events(spark, data_dir)
    return (ev.filter(F.col("event").isNotNull() & F.col("user_id").isNotNull()
                      & F.col("ts").isNotNull())
            .select(*SCAN_COLS))


def scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event running state: session number, lifetime purchases, cart balance."""
    return sessions.scan_user_events(session_events(spark, data_dir))


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session counts of views, tech views, cart adds, purchases and the top purchase."""
    return sessions.session_summaries(scanned(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier inputs for each closed session, as of its logout."""
    return sessions.session_features(summaries(spark, data_dir))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its shopper's session number (a logout closes a session)."""
    return sessions.sessionize(scanned(spark, data_dir))


def cart_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items left in the cart after every event."""
    return sessions.cart_balance(scanned(spark, data_dir))


def lifetime_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each shopper's purchases, never reset."""
    return sessions.lifetime_purchases(scanned(spark, data_dir))


def session_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and Electronics views per session, with a closed flag."""
    return sessions.session_views(summaries(spark, data_dir))


def session_cart_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart additions per session."""
    return sessions.session_cart_adds(summaries(spark, data_dir))


def session_max_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest completed purchase per session, 0.0 when none."""
    return sessions.session_max_purchase(summaries(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audience classifier's inputs for each closed session."""
    return features(spark, data_dir)


def cart_abandoners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sessions ending with items in the cart."""
    return audiences.cart_abandoners(session_features(spark, data_dir))


def frequent_buyers(spark: SparkSession, data_dir: str, min_purchases: int = 3) -> DataFrame:
    """Closed sessions of shoppers with at least three lifetime purchases."""
    return audiences.frequent_buyers(session_features(spark, data_dir), min_purchases)


def premium_buyers(spark: SparkSession, data_dir: str, above: float = 1500.0) -> DataFrame:
    """Closed sessions with a single purchase above the premium threshold."""
    return audiences.premium_buyers(session_features(spark, data_dir), above)


def category_affinity(spark: SparkSession, data_dir: str, min_share: float = 0.6
                      ) -> DataFrame:
    """Closed sessions where at least 60% of views were Electronics."""
    return audiences.category_affinity(session_features(spark, data_dir), min_share)


def churn_risk(spark: SparkSession, data_dir: str, min_views: int = 5) -> DataFrame:
    """Closed sessions with many views and no cart addition."""
    return audiences.churn_risk(session_features(spark, data_dir), min_views)


def classify_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed session with all the audience labels it matches."""
    return audiences.classify_audiences(session_features(spark, data_dir))


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and distinct shoppers per audience label over the whole history."""
    return audiences.audience_sizes(classify_audiences(spark, data_dir))


def label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and distinct shoppers per exact label combination."""
    return audiences.label_combinations(classify_audiences(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per hour of their first event that reached a view, a cart add
    and a purchase."""
    return sessions.session_funnel(summaries(spark, data_dir))


def daily_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and shoppers per audience label per UTC day of the logout."""
    labelled = audiences.classify_audiences(features(spark, data_dir), keep=("ts",))
    return audiences.daily_audience_sizes(labelled)


def audience_membership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the table of who belongs to each audience and since when."""
    return written(memberships.audience_memberships(features(spark, data_dir)), "audience_memberships")


def audience_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What shoppers did in the week after each audience label."""
    return memberships.audience_outcomes(scanned(spark, data_dir), features(spark, data_dir))


def audience_corrections_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes a corrected audience record for every logout that was labelled wrongly
    because events arrived late or out of order; returns the corrections.

    A record without labels withdraws the earlier one.  The records go to the audience
    topic's table in ``out_dir``."""
    named = read_shop_events(spark, data_dir).filter(F.col("event").isNotNull() & F.col("user_id").isNotNull())
    arrived = sessions.scan_user_events(named.select(*SCAN_COLS), order=sessions.ARRIVAL_ORDER)
    published = sessions.session_features(sessions.session_summaries(arrived))
    found = written(memberships.audience_corrections(published, features(spark, data_dir)), "audience_corrections")
    value = wire.encode_audience(F.col("user_id"), F.col("agent_type"), F.col("audiencias"), F.col("timestamp"))
    publish(found.select(F.to_json(F.struct("user_id", "seq")).alias("key"), value.alias("value")), 0,
            out_dir or scratch_path(spark, "audience_corrections"), schema.AUDIENCE_TOPIC)
    return found
