"""Audience rules over closed-session features.

Rules are independent ``(label, condition)`` pairs; a session carries every
label whose condition holds, in rule order.  The same rules serve batch
history and the streaming classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schema


@dataclass(frozen=True)
class AudienceThresholds:
    min_purchases: int = 3      # lifetime purchases for a frequent customer
    premium_above: float = 1500.0  # a single purchase strictly above this
    min_tech_share: float = 0.6  # share of views in the tech category
    min_views: int = 5          # views without any cart add for churn risk


def cart_abandoner_rule() -> Column:
    """Items still in the cart at logout after at least one add."""
    return (F.col("cart_adds") > 0) & (F.col("open_cart") > 0)


def frequent_buyer_rule(min_purchases: int = 3) -> Column:
    return F.col("lifetime_purchases") >= min_purchases


def premium_buyer_rule(above: float = 1500.0) -> Column:
    return F.col("max_purchase") > F.lit(float(above))


def category_affinity_rule(min_share: float = 0.6) -> Column:
    share = F.when(F.col("views") > 0,
                   F.col("tech_views").cast("double") / F.col("views").cast("double"))
    return F.coalesce((F.col("views") > 0) & (share >= F.lit(float(min_share))), F.lit(False))


def churn_risk_rule(min_views: int = 5) -> Column:
    return (F.col("views") >= min_views) & (F.col("cart_adds") == 0)


def audience_rules(t: AudienceThresholds = AudienceThresholds()) -> list[tuple[str, Column]]:
    """The five rules in the order their labels are listed."""
    return [
        (schema.LABEL_CART_ABANDONER, cart_abandoner_rule()),
        (schema.LABEL_FREQUENT, frequent_buyer_rule(t.min_purchases)),
        (schema.LABEL_PREMIUM, premium_buyer_rule(t.premium_above)),
        (schema.LABEL_TECH, category_affinity_rule(t.min_tech_share)),
        (schema.LABEL_CHURN_RISK, churn_risk_rule(t.min_views)),
    ]


def _single_rule(features: DataFrame, label: str, rule: Column, cols: list[str]) -> DataFrame:
    return (features.filter(F.coalesce(rule, F.lit(False)))
            .select("seq", "user_id", *cols, F.lit(label).alias("label")))


def cart_abandoners(features: DataFrame) -> DataFrame:
    return _single_rule(features, schema.LABEL_CART_ABANDONER, cart_abandoner_rule(),
                        ["cart_adds", "open_cart"])


def frequent_buyers(features: DataFrame, min_purchases: int = 3) -> DataFrame:
    return _single_rule(features, schema.LABEL_FREQUENT, frequent_buyer_rule(min_purchases),
                        ["lifetime_purchases"])


def premium_buyers(features: DataFrame, above: float = 1500.0) -> DataFrame:
    return _single_rule(features, schema.LABEL_PREMIUM, premium_buyer_rule(above),
                        ["max_purchase"])


def category_affinity(features: DataFrame, min_share: float = 0.6) -> DataFrame:
    return _single_rule(features, schema.LABEL_TECH, category_affinity_rule(min_share),
                        ["views", "tech_views"])


def churn_risk(features: DataFrame, min_views: int = 5) -> DataFrame:
    return _single_rule(features, schema.LABEL_CHURN_RISK, churn_risk_rule(min_views),
                        ["views", "cart_adds"])


def matched_labels(rules: list[tuple[str, Column]]) -> Column:
    """The labels whose rule holds, in rule order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label))
                                     for label, cond in rules]))


def join_labels(labels: Column) -> Column:
    return F.array_join(labels, schema.LABEL_SEPARATOR)


def classify_audiences(features: DataFrame,
                       rules: list[tuple[str, Column]] | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per closed session matching at least one rule; ``keep`` names
    extra feature columns to carry along."""
    rules = rules or audience_rules()
    return (features.withColumn("labels", matched_labels(rules))
            .filter(F.size("labels") > 0)
            .select("user_id", "seq", "agent_type", "labels",
                    join_labels(F.col("labels")).alias("audiencias"),
                    F.col("event_time").alias("timestamp"), *keep))


def audience_sizes(aud: DataFrame) -> DataFrame:
    """Sessions and distinct users per label; a session counts under each label."""
    return (aud.select("user_id", F.explode("labels").alias("label"))
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.countDistinct("user_id").alias("users")))


def label_combinations(aud: DataFrame) -> DataFrame:
    """Sessions and distinct users per exact label combination."""
    return (aud.groupBy("audiencias")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.countDistinct("user_id").alias("users")))


def daily_audience_sizes(aud: DataFrame) -> DataFrame:
    """Sessions and distinct users per label per UTC day of the logout
    (``aud`` must carry the logout's ``ts``)."""
    micros = F.unix_micros("ts")
    day = F.timestamp_micros(micros - F.pmod(micros, F.lit(86_400 * 1_000_000)))
    return (aud.select(day.alias("window_start"), "user_id", F.explode("labels").alias("label"))
            .groupBy("window_start", "label")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.countDistinct("user_id").alias("users")))
