"""Reference SQL (DuckDB dialect) for the event-history jobs.

Each constant states, over a view named ``shop_events``, what the job of the
same name in ``history`` returns.  Tests compare the jobs with these queries.
"""

def usable_cte(require_ts: bool = True) -> str:
    """CTE ``ev``: usable events, one row per seq."""
    ts_filter = " AND ts IS NOT NULL" if require_ts else ""
    return f"""
ev AS (
  SELECT seq, any_value(user_id) AS user_id, any_value(ts) AS ts, any_value(event) AS event,
         any_value(product) AS product, any_value(category) AS category,
         any_value(city) AS city, any_value(price) AS price,
         any_value(arrival_ts) AS arrival_ts
  FROM shop_events
  WHERE event IS NOT NULL AND user_id IS NOT NULL{ts_filter}
  GROUP BY seq
)"""


_USABLE = usable_cte()


def _windowed(seconds: int, time_col: str = "ts", require_ts: bool = True) -> str:
    """CTEs ``ev`` and ``w``: usable events with their tumbling window."""
    return usable_cte(require_ts) + f""",
w AS (
  SELECT *, to_timestamp(floor(epoch({time_col}) / {seconds}) * {seconds}) AS window_start,
         to_timestamp(floor(epoch({time_col}) / {seconds}) * {seconds} + {seconds})
           AS window_end
  FROM ev
)"""


_HOURLY = _windowed(3600) + """,
hourly AS (
  SELECT window_start, window_end, CAST(count(*) AS BIGINT) AS total_events,
    floor(count(*) / 3600.0 * 100 + 0.5) / 100 AS events_per_second,
    CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
    CAST(count(*) FILTER (WHERE event = 'ADD_CART') AS BIGINT) AS add_cart,
    CAST(count(*) FILTER (WHERE event = 'PURCHASE') AS BIGINT) AS purchases,
    CAST(count(*) FILTER (WHERE event = 'PAYMENT_FAILED') AS BIGINT) AS payment_failed
  FROM w GROUP BY window_start, window_end
),
hm AS (
  SELECT *, CASE WHEN add_cart = 0 THEN 0.0
                 ELSE floor(CAST(100 AS DOUBLE) * purchases / add_cart * 10 + 0.5) / 10 END AS conversion_pct
  FROM hourly
)"""

_EVENT_COLS = "seq, user_id, ts, event, product, category, city, price"

PRODUCT_VIEWS_SQL = "WITH " + _USABLE + f"""
SELECT {_EVENT_COLS} FROM ev WHERE event = 'VIEW_PRODUCT' AND product IS NOT NULL"""

PRODUCT_PURCHASES_SQL = "WITH " + _USABLE + f"""
SELECT {_EVENT_COLS} FROM ev WHERE event = 'PURCHASE' AND product IS NOT NULL"""

PURCHASES_SQL = "WITH " + _USABLE + f"""
SELECT {_EVENT_COLS} FROM ev WHERE event = 'PURCHASE'"""

BROWSE_EVENTS_SQL = "WITH " + _USABLE + """
SELECT seq, user_id, ts, event, product, category,
       coalesce(category = 'Electronics', false) AS is_electronics
FROM ev WHERE event IN ('VIEW_PRODUCT', 'SEARCH')"""

CHECKOUT_EVENTS_SQL = "WITH " + _USABLE + """
SELECT seq, user_id, ts, event, product, city, price
FROM ev WHERE event IN ('PURCHASE', 'PAYMENT_FAILED')"""

DAYPART_EVENTS_SQL = "WITH " + _USABLE + """
SELECT seq, user_id, ts, event, CAST(hour(ts) AS INTEGER) AS hour
FROM ev WHERE hour(ts) >= 22 OR hour(ts) < 5"""

CALENDAR_FEATURES_SQL = "WITH " + _USABLE + """
SELECT seq, user_id, ts, event, CAST(ts AS DATE) AS event_date,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) AS INTEGER) AS day_of_week,
       isodow(ts) >= 6 AS is_weekend
FROM ev"""

DEDUPE_REPLAYED_EVENTS_SQL = """
SELECT DISTINCT * FROM shop_events"""

EVENT_TOTALS_SQL = "WITH " + _HOURLY + """
SELECT window_start, window_end, total_events FROM hm"""

EVENT_RATE_SQL = "WITH " + _HOURLY + """
SELECT window_start, events_per_second FROM hm"""

ACTIVE_USERS_SQL = "WITH " + _HOURLY + """
SELECT window_start, active_users FROM hm"""

HOURLY_METRICS_SQL = "WITH " + _HOURLY + """
SELECT window_start, window_end, total_events, events_per_second, active_users, add_cart,
       purchases, payment_failed, conversion_pct FROM hm"""

CONVERSION_RATE_SQL = "WITH " + _HOURLY + """
SELECT window_start, add_cart, purchases, conversion_pct FROM hm"""

EVENTS_BY_TYPE_SQL = "WITH " + _windowed(3600) + """
SELECT window_start, event, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY ALL"""

VIEWS_BY_PRODUCT_SQL = "WITH " + _windowed(3600) + """
SELECT window_start, product, CAST(count(*) AS BIGINT) AS n FROM w
WHERE event = 'VIEW_PRODUCT' AND product IS NOT NULL GROUP BY ALL"""

PURCHASES_BY_PRODUCT_SQL = "WITH " + _windowed(3600) + """
SELECT window_start, product, CAST(count(*) AS BIGINT) AS n FROM w
WHERE event = 'PURCHASE' AND product IS NOT NULL GROUP BY ALL"""

PURCHASES_BY_CITY_SQL = "WITH " + _windowed(3600) + """
SELECT window_start, coalesce(city, 'UNKNOWN') AS city, CAST(count(*) AS BIGINT) AS n FROM w
WHERE event = 'PURCHASE' GROUP BY ALL"""


def _top(event: str) -> str:
    return "WITH " + _windowed(86400) + f""",
c AS (
  SELECT window_start, product, CAST(count(*) AS BIGINT) AS n FROM w
  WHERE event = '{event}' AND product IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
                                    ORDER BY n DESC, product ASC) AS INTEGER) AS rank
  FROM c
)
SELECT window_start, rank, product, n FROM r WHERE rank <= 5"""


TOP_VIEWED_PRODUCTS_SQL = _top("VIEW_PRODUCT")
TOP_PURCHASED_PRODUCTS_SQL = _top("PURCHASE")

LOW_CONVERSION_ALERTS_SQL = "WITH " + _HOURLY + """
SELECT window_start, add_cart, purchases, conversion_pct FROM hm
WHERE add_cart > 0 AND conversion_pct < 20.0"""

PAYMENT_FAILURE_ALERTS_SQL = "WITH " + _HOURLY + """
SELECT window_start, purchases, payment_failed FROM hm
WHERE payment_failed > 0 AND payment_failed >= purchases * 0.3"""

WINDOW_ALERTS_SQL = "WITH " + _HOURLY + """
SELECT window_start, 'low_conversion' AS alert, add_cart, purchases, payment_failed,
       conversion_pct
FROM hm WHERE add_cart > 0 AND conversion_pct < 20.0
UNION ALL
SELECT window_start, 'payment_failures', add_cart, purchases, payment_failed, conversion_pct
FROM hm WHERE payment_failed > 0 AND payment_failed >= purchases * 0.3"""

def window_metrics_sql(seconds: int = 15, time_col: str = "ts", require_ts: bool = True,
                       alert_counts: bool = False) -> str:
    """The full metrics record per window; with ``alert_counts`` the counts
    behind the alerts are added."""
    extra = (", CAST(b.add_cart AS BIGINT) AS add_cart, CAST(b.purchases AS BIGINT) AS purchases,"
             " CAST(b.payment_failed AS BIGINT) AS payment_failed") if alert_counts else ""
    return ("WITH " + _windowed(seconds, time_col, require_ts) + """,
base AS (
  SELECT window_start, window_end, CAST(count(*) AS BIGINT) AS total_events,
    floor(count(*) / """ + f"{seconds}.0" + """ * 100 + 0.5) / 100 AS events_per_second,
    CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
    count(*) FILTER (WHERE event = 'ADD_CART') AS add_cart,
    count(*) FILTER (WHERE event = 'PURCHASE') AS purchases,
    count(*) FILTER (WHERE event = 'PAYMENT_FAILED') AS payment_failed
  FROM w GROUP BY ALL
),
types AS (
  SELECT window_start, map_from_entries(list((event, n))) AS events_by_type
  FROM (SELECT window_start, event, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY ALL)
  GROUP BY window_start
),
prod AS (
  SELECT window_start, kind, product, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT window_start, 'view' AS kind, product FROM w
    WHERE event = 'VIEW_PRODUCT' AND product IS NOT NULL
    UNION ALL
    SELECT window_start, 'buy', product FROM w WHERE event = 'PURCHASE' AND product IS NOT NULL)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, kind
                               ORDER BY n DESC, product ASC) AS rank
  FROM prod
),
tops AS (
  SELECT window_start,
    list({'product': product, 'n': n} ORDER BY rank) FILTER (WHERE kind = 'view')
      AS top_viewed,
    list({'product': product, 'n': n} ORDER BY rank) FILTER (WHERE kind = 'buy')
      AS top_purchased
  FROM ranked WHERE rank <= 5 GROUP BY window_start
),
cities AS (
  SELECT window_start, map_from_entries(list((city, n))) AS purchases_by_city
  FROM (SELECT window_start, coalesce(city, 'UNKNOWN') AS city, CAST(count(*) AS BIGINT) AS n
        FROM w WHERE event = 'PURCHASE' GROUP BY ALL)
  GROUP BY window_start
)
SELECT b.window_start, b.window_end, b.total_events, b.events_per_second, b.active_users,
  t.events_by_type,
  CASE WHEN b.add_cart = 0 THEN 0.0
       ELSE floor(CAST(100 AS DOUBLE) * b.purchases / b.add_cart * 10 + 0.5) / 10 END AS conversion_pct,
  coalesce(p.top_viewed, []) AS top_viewed, coalesce(p.top_purchased, []) AS top_purchased,
  coalesce(c.purchases_by_city, MAP {}) AS purchases_by_city""" + extra + """
FROM base b JOIN types t USING (window_start)
LEFT JOIN tops p USING (window_start) LEFT JOIN cities c USING (window_start)""")


WINDOW_METRICS_SQL = window_metrics_sql()
