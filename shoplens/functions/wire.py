"""Encoders for the wire formats of the four topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import wire_time_text

KEEP_NULLS = {"ignoreNullFields": "false"}


def ranked_object(ranked: Column) -> Column:
    """A ranked ``array<struct<product, n>>`` as a JSON object whose key order
    is the rank order."""
    return F.map_from_entries(F.transform(ranked, lambda e: F.struct(e["product"], e["n"])))


def encode_metrics(window_end: Column, total: Column, rate: Column, users: Column,
                   by_type: Column, conversion: Column, top_viewed: Column,
                   top_purchased: Column, by_city: Column) -> Column:
    """One metrics record, keys in the order the dashboard expects."""
    return F.to_json(F.struct(
        wire_time_text(window_end).alias("timestamp"),
        total.alias("eventosTotales"),
        rate.alias("eventosPorSegundo"),
        users.alias("usuariosActivos"),
        by_type.alias("eventosPorTipo"),
        conversion.alias("conversion"),
        ranked_object(top_viewed).alias("topProductosVistos"),
        ranked_object(top_purchased).alias("topProductosComprados"),
        by_city.alias("comprasPorCiudad"),
    ))


def encode_metrics_row() -> Column:
    """``encode_metrics`` over the columns of a window-metrics row."""
    return encode_metrics(F.col("window_end"), F.col("total_events"),
                          F.col("events_per_second"), F.col("active_users"),
                          F.col("events_by_type"), F.col("conversion_pct"),
                          F.col("top_viewed"), F.col("top_purchased"),
                          F.col("purchases_by_city"))


def encode_audience(user_id: Column, agent_type: Column, audiencias: Column,
                    timestamp: Column) -> Column:
    """The four-field audience record; null fields are written as JSON null."""
    return F.to_json(F.struct(user_id.alias("user_id"), agent_type.alias("agent_type"),
                              audiencias.alias("audiencias"), timestamp.alias("timestamp")),
                     KEEP_NULLS)


def encode_event() -> Column:
    """A landed event as its wire message; every key present, nulls as null."""
    fields = [F.col("event_time").alias("timestamp") if k == "timestamp" else F.col(k)
              for k in schema.WIRE_FIELDS]
    return F.to_json(F.struct(*fields), KEEP_NULLS)


def route_topic() -> Column:
    """Checkout attempts go to the checkout topic, all else to user activity."""
    return (F.when(F.coalesce(F.col("event").isin(*schema.CHECKOUT_EVENTS), F.lit(False)),
                   F.lit(schema.CHECKOUT_TOPIC))
            .otherwise(F.lit(schema.USER_ACTIVITY_TOPIC)))
