"""How likely a session is to end in a purchase, judged before its first checkout or its logout.

A session's *open part* is its events before the first purchase, failed payment or logout.
The model sees only that part and the shopper's earlier sessions, so it gives the same chance
whatever event comes next.  It is a logistic regression: its chances are calibrated by
themselves, and it is trained with distributed sums however long the history is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import count_if, is_event, utc_hour

ENDS = (*schema.CHECKOUT_EVENTS, schema.LOGOUT)
NUMBERS = ["log_views", "log_searches", "log_adds", "log_removes", "log_cart", "has_cart", "log_minutes", "log_others",
           "past_rate", "log_sessions", "log_price", "tech_share", "adds_share", "last_is_add", "last_is_remove", "last_is_view"]
CATEGORIES = ["profile", "part_of_day"]


def open_sessions(scanned: DataFrame) -> DataFrame:
    """One row for each session that starts with an open part: its key, first time, the time
    it was closed (null: not yet), whether it ``bought``, and the inputs of the model.

    ``scanned`` has every event with its session number, cart and lifetime purchases."""
    session = Window.partitionBy("user_id", "session_no").orderBy("ts", "seq")
    ended = F.coalesce(F.col("event").isin(*ENDS), F.lit(False))
    is_open = F.sum(ended.cast("int")).over(session.rowsBetween(Window.unboundedPreceding, Window.currentRow)) == 0
    events = scanned.withColumn("open", is_open)

    def seen(*names: str):
        return F.log1p(count_if(F.col("open") & F.col("event").isin(*names)))

    view = F.col("open") & F.col("event").isin(*schema.BROWSE_EVENTS)
    adds, views = count_if(F.col("open") & is_event(schema.ADD_CART)), count_if(view)
    place = F.when(F.col("open"), F.struct("ts", "seq", "event", "open_cart", "lifetime_purchases", "agent_type"))
    known = ("VIEW_PRODUCT", "SEARCH", "ADD_CART", "REMOVE_CART", "LOGIN")
    per = events.groupBy("user_id", "session_no").agg(
        count_if(is_event(schema.PURCHASE)).alias("purchases"), F.max(F.when(is_event(schema.LOGOUT), F.col("ts"))).alias("closed"),
        F.min(place).alias("first"), F.max(place).alias("last"),
        seen(schema.VIEW_PRODUCT).alias("log_views"), seen(schema.SEARCH).alias("log_searches"),
        seen(schema.ADD_CART).alias("log_adds"), seen(schema.REMOVE_CART).alias("log_removes"),
        F.log1p(count_if(F.col("open") & ~F.col("event").isin(*known))).alias("log_others"),
        F.coalesce(F.avg(F.when(F.col("open"), F.log1p(F.greatest("price", F.lit(0.0))))), F.lit(0.0)).alias("log_price"),
        (count_if(view & (F.col("category") == schema.TECH_CATEGORY)) / F.greatest(views, F.lit(1))).alias("tech_share"),
        (adds / F.greatest(views + adds, F.lit(1))).alias("adds_share"))
    last = F.col("last.event")
    return per.where("first is not null").select(
        "user_id", "session_no", F.col("first.ts").alias("ts"), "closed",
        (F.col("purchases") > 0).alias("bought"), "log_views", "log_searches", "log_adds", "log_removes", "log_others",
        "log_price", "tech_share", "adds_share", F.log1p(F.col("last.open_cart")).alias("log_cart"),
        (F.col("last.open_cart") > 0).cast("double").alias("has_cart"),
        F.log1p((F.unix_seconds("last.ts") - F.unix_seconds("first.ts")) / 60).alias("log_minutes"),
        ((F.col("first.lifetime_purchases") + 1) / (F.col("session_no") + 3)).alias("past_rate"),
        F.log1p(F.col("session_no")).alias("log_sessions"),
        *[(last == name).cast("double").alias(f"last_is_{kind}") for name, kind in (
            (schema.ADD_CART, "add"), (schema.REMOVE_CART, "remove"), (schema.VIEW_PRODUCT, "view"))],
        F.coalesce("last.agent_type", F.lit("unknown")).alias("profile"),
        F.floor(utc_hour("first.ts") / 6).cast("string").alias("part_of_day"))


def train_intent(sessions: DataFrame) -> PipelineModel:
    """Learn from closed sessions whether they end in a purchase."""
    index = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_no" for c in CATEGORIES], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_is" for c in CATEGORIES])
    assemble = VectorAssembler(inputCols=[*NUMBERS, *encode.getOutputCols()], outputCol="features")
    fit = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50)
    known = sessions.where("closed is not null").withColumn("label", F.col("bought").cast("double"))
    return Pipeline(stages=[index, encode, assemble, fit]).fit(known)


def score_intent(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """The chance ``p`` of a purchase for each session."""
    return model.transform(sessions).select("user_id", "session_no", "bought", vector_to_array("probability")[1].alias("p"))
