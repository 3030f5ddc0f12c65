"""How shoppers really behave: figures per shopper profile and the effect of campaigns, in the
terms in which shop traffic is modelled (chances, ranges and multipliers)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schema
from shoplens.functions.columns import count_if, is_event, utc_hour
from shoplens.operators.reports import BASELINE, assign_campaigns, merge_periods
from shoplens.session import written

HOUR_MICROS = 3_600_000_000


def _ratio(number: Column, by: Column) -> Column:
    """Unrounded quotient; null when a side is missing or the divisor is zero."""
    return F.when(by != 0, number.cast("double") / by.cast("double"))


def _is_any(names: tuple[str, ...]) -> Column:
    return F.coalesce(F.col("event").isin(*names), F.lit(False))


def exact_ranks(values: DataFrame, group: list[str], low: int = 1, high: int = 19, of: int = 20) -> DataFrame:
    """Of the m values of each group in ascending order, the ceil(m * low / of)-th as ``low`` and
    the ceil(m * high / of)-th as ``high``.

    Equal values are counted first.  The counts are cut into ranges of group and value, so a
    large group is summed up in several tasks; each range starts from the total of those before it.
    """
    counts = values.groupBy(*group, "value").agg(F.count("*").alias("n"))
    cut = written(counts.repartitionByRange(*group, "value").withColumn("part", F.spark_partition_id()), "value_counts")
    parts = Window.partitionBy(*group)
    totals = cut.groupBy(*group, "part").agg(F.sum("n").alias("in_part")).select(
        *group, "part", F.sum("in_part").over(parts).alias("m"),
        (F.sum("in_part").over(parts.orderBy("part")) - F.col("in_part")).alias("before"))
    running = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "part").orderBy("value"))

    def at(share: int, name: str) -> Column:
        return F.min(F.when(F.col("upto") * of >= F.col("m") * share, F.col("value"))).alias(name)

    return cut.join(totals, [*group, "part"]).withColumn("upto", running).groupBy(*group).agg(at(low, "low"), at(high, "high"))


def profile_calibration(scanned: DataFrame) -> DataFrame:
    """Behaviour of each shopper profile over its closed sessions.

    ``scanned`` has every event with its session number.  A session's profile is that of its
    logout; sessions without one are left out."""
    session = Window.partitionBy("user_id", "session_no")
    closing = F.max(F.when(is_event(schema.LOGOUT), F.col("agent_type"))).over(session)
    before = F.lag("ts").over(session.orderBy("ts", "seq"))
    checkout = _is_any(schema.CHECKOUT_EVENTS)
    events = written(scanned.select(
        "user_id", "session_no", "ts", "event", closing.alias("profile"), F.when(checkout, F.col("price")).alias("value"),
        F.floor((F.unix_micros("ts") - F.unix_micros(before)) / 1_000_000).alias("wait")).where("profile is not null"),
        "profile_events")

    per_session = events.groupBy("profile", "user_id", "session_no").agg(
        F.min("ts").alias("first_ts"), count_if(_is_any(schema.BROWSE_EVENTS)).alias("views"),
        count_if(is_event(schema.ADD_CART)).alias("adds"), count_if(is_event(schema.REMOVE_CART)).alias("removes"),
        count_if(checkout).alias("checkouts"))
    per_session = written(per_session, "profile_sessions")
    with_add = count_if(F.col("adds") > 0)
    totals = per_session.groupBy("profile").agg(
        F.count("*").alias("sessions"), _ratio(F.count("*"), F.countDistinct("user_id")).alias("sessions_per_user"),
        _ratio(F.sum("adds"), F.sum("views")).alias("add_prob"), _ratio(F.sum("removes"), F.sum("adds")).alias("remove_prob"),
        _ratio(count_if((F.col("adds") > 0) & (F.col("checkouts") > 0)), with_add).alias("buy_prob"))
    hours = (per_session.groupBy("profile", utc_hour("first_ts").alias("hour")).agg(F.count("*").alias("n"))
             .groupBy("profile").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "n")))).alias("starts_by_hour")))

    def values(frame: DataFrame, *names: str) -> DataFrame:
        each = F.array(*[F.struct(F.lit(n).alias("kind"), F.col(n).cast("double").alias("value")) for n in names])
        return frame.select("profile", F.inline(each)).where("value is not null")

    ranks = exact_ranks(values(events, "value", "wait").union(values(per_session, "views")), ["profile", "kind"])
    kinds = {f"{kind}_{end}": F.max(F.when(F.col("kind") == kind, F.col(end))).cast(to)
             for kind, to in (("views", "long"), ("value", "double"), ("wait", "long")) for end in ("low", "high")}
    ranges = ranks.groupBy("profile").agg(*[c.alias(name) for name, c in kinds.items()])
    return totals.join(ranges, "profile", "left").join(hours, "profile").select(
        F.col("profile").alias("agent_type"), "sessions", "sessions_per_user", "views_low", "views_high", "add_prob",
        "remove_prob", "buy_prob", "value_low", "value_high", "wait_low", "wait_high", "starts_by_hour")


def _hours_within(calendar: DataFrame, first: Column, last: Column) -> Column:
    """Aggregate: hours of merged periods between two times (in microseconds)."""
    inside = F.least(F.unix_micros("ends_at"), last) - F.greatest(F.unix_micros("starts_at"), first)
    return F.sum(F.greatest(inside, F.lit(0))) / HOUR_MICROS


def scenario_calibration(scanned: DataFrame, calendar: DataFrame) -> DataFrame:
    """What each campaign changes against the time outside all campaigns.

    A session belongs, whole, to every campaign in which its first event lies.  Each multiplier is
    the campaign's figure divided by that of the sessions in no campaign."""
    checkout, browse = _is_any(schema.CHECKOUT_EVENTS), _is_any(schema.BROWSE_EVENTS)
    price = F.when(checkout, F.col("price"))
    by_category = scanned.groupBy("user_id", "session_no", F.when(browse, F.col("category")).alias("category")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"),
        count_if(is_event(schema.ADD_CART)).alias("adds"), count_if(checkout).alias("checkouts"),
        F.sum(price).alias("value"), F.count(price).alias("priced"))
    facts = by_category.groupBy("user_id", "session_no").agg(
        F.min("first").alias("ts"), F.max("last").alias("last_ts"), F.sum("adds").alias("adds"),
        F.sum("checkouts").alias("checkouts"), F.sum("value").alias("value"), F.sum("priced").alias("priced"),
        F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", "n"))).alias("categories"))
    as_events = facts.withColumns({"seq": F.col("session_no"), "event": F.lit(None).cast("string"), "start": F.col("ts")})
    sessions = written(assign_campaigns(as_events, calendar, keep=(
        "start", "last_ts", "adds", "checkouts", "value", "priced", "categories")), "campaign_sessions")

    # From here on there is one row for each campaign name, or name and category.
    span = sessions.agg(F.unix_micros(F.min("start")).alias("lo"), F.unix_micros(F.max("last_ts")).alias("hi"))
    lo, hi = F.first("lo"), F.first("hi")
    periods = merge_periods(calendar).join(F.broadcast(span))
    hours = periods.groupBy("name").agg(_hours_within(periods, F.col("lo"), F.col("hi")).alias("hours"))
    every = merge_periods(calendar.withColumn("name", F.lit(BASELINE))).join(F.broadcast(span), how="right")
    outside = every.agg(F.lit(BASELINE).alias("name"), (
        (hi - lo) / HOUR_MICROS - F.coalesce(_hours_within(every, F.col("lo"), F.col("hi")), F.lit(0))).alias("hours"))
    with_add = count_if(F.col("adds") > 0)
    figures = (sessions.groupBy("campaign").agg(
        F.count("*").alias("sessions"), _ratio(count_if((F.col("adds") > 0) & (F.col("checkouts") > 0)), with_add).alias("purchase"),
        _ratio(F.sum("value"), F.sum("priced")).alias("value"))
        .join(hours.union(outside), F.col("campaign") == F.col("name"), "left")
        .withColumn("frequency", _ratio(F.col("sessions"), F.col("hours"))))
    per_category = sessions.select("campaign", F.inline("categories")).groupBy("campaign", "category").agg(F.sum("n").alias("n"))
    shares = per_category.withColumn("share", _ratio(F.col("n"), F.sum("n").over(Window.partitionBy("campaign"))))

    usual = figures.where(F.col("campaign") == BASELINE).select(
        *[F.col(c).alias(f"usual_{c}") for c in ("purchase", "frequency", "value")])
    usual_share = shares.where(F.col("campaign") == BASELINE).select("category", F.col("share").alias("usual_share"))
    categories = (shares.join(usual_share, "category").groupBy("campaign").agg(F.map_from_entries(
        F.collect_list(F.struct("category", F.col("share") / F.col("usual_share")))).alias("category_mult")))
    none = F.map_from_entries(F.array().cast("array<struct<key:string,value:double>>"))
    return (figures.where(F.col("campaign") != BASELINE).join(F.broadcast(usual), how="left").join(categories, "campaign", "left")
            .select("campaign", "sessions", *[_ratio(F.col(c), F.col(f"usual_{c}")).alias(f"{c}_mult")
                                              for c in ("purchase", "frequency", "value")],
                    F.coalesce("category_mult", none).alias("category_mult")))
