"""Fixed vocabulary and schemas of the shop's event and result records."""

from __future__ import annotations

from pyspark.sql import types as T

# Event names as producers send them.  Comparisons are exact and case-sensitive.
LOGIN = "LOGIN"
SEARCH = "SEARCH"
VIEW_PRODUCT = "VIEW_PRODUCT"
ADD_CART = "ADD_CART"
REMOVE_CART = "REMOVE_CART"
PURCHASE = "PURCHASE"
PAYMENT_FAILED = "PAYMENT_FAILED"
LOGOUT = "LOGOUT"

# Event names that count as a view for audience rules (searches included).
BROWSE_EVENTS = (VIEW_PRODUCT, SEARCH)
# Event names that are checkout attempts and travel on the checkout topic.
CHECKOUT_EVENTS = (PURCHASE, PAYMENT_FAILED)

# Category whose share of views drives the technology-interest audience.
TECH_CATEGORY = "Electronics"

# Grouping value for a purchase that carries no city.
UNKNOWN_CITY = "UNKNOWN"

# Topic names: two input topics and two output topics.
USER_ACTIVITY_TOPIC = "shop.user-activity"
CHECKOUT_TOPIC = "shop.checkout"
METRICS_TOPIC = "shop.metrics-out"
AUDIENCE_TOPIC = "shop.audience-out"

# Audience labels, in the order the rules are evaluated and listed.
LABEL_CART_ABANDONER = "ALTA_INTENCION_COMPRA / ABANDONO_CARRITO"
LABEL_FREQUENT = "CLIENTE_FRECUENTE"
LABEL_PREMIUM = "CLIENTE_PREMIUM"
LABEL_TECH = "INTERESADO_TECNOLOGIA"
LABEL_CHURN_RISK = "RIESGO_ABANDONO"
LABEL_SEPARATOR = " | "

# Result envelope tags for the live dashboard feed.
KIND_METRICS = "metrica"
KIND_AUDIENCE = "audiencia"

# Keys of a wire event message, in the order producers write them.
WIRE_FIELDS = (
    "event", "product", "category", "city", "price", "timestamp",
    "user_id", "company", "agent_id", "agent_type",
)

# Typed event history (one row per landed input message).
SHOP_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("agent_type", T.StringType()),
])

# Raw topic records, as a consumer receives them.
TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CAMPAIGN_CALENDAR = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("starts_at", T.TimestampType()),
    T.StructField("ends_at", T.TimestampType()),
])
