"""Reference SQL (DuckDB dialect) for the session and audience jobs.

Each constant states, over a view named ``shop_events``, what the job of the
same name returns.  They fold each user's whole history in one window
partition, which is fine for checking small data and is exactly what the
Spark jobs avoid at scale.  Tests compare the jobs with these queries.
"""


def scan_cte(order: str = "ts, seq", where: str = "ts IS NOT NULL") -> str:
    """CTEs ``ev``, ``scan``, ``sess``, ``features`` and ``labelled`` over the
    events passing ``where``, each user's events folded in ``order``."""
    return """
ev AS (
  SELECT seq, any_value(user_id) AS user_id, any_value(ts) AS ts, any_value(event) AS event,
         any_value(product) AS product, any_value(category) AS category,
         any_value(price) AS price, any_value(event_time) AS event_time,
         any_value(agent_type) AS agent_type, any_value(arrival_ts) AS arrival_ts
  FROM shop_events
  WHERE event IS NOT NULL AND user_id IS NOT NULL AND (""" + where + """)
  GROUP BY seq
),

o AS (
  SELECT *,
    CAST(coalesce(sum(CASE WHEN event = 'LOGOUT' THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_id ORDER BY """ + order + """
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS session_no,
    CAST(sum(CASE WHEN event = 'PURCHASE' THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_id ORDER BY """ + order + """ ROWS UNBOUNDED PRECEDING) AS BIGINT)
      AS lifetime_purchases,
    CASE WHEN event = 'ADD_CART' THEN 1 WHEN event = 'REMOVE_CART' THEN -1 ELSE 0 END AS d
  FROM ev
),
s AS (
  SELECT *, sum(d) OVER (PARTITION BY user_id ORDER BY """ + order + """ ROWS UNBOUNDED PRECEDING) AS s
  FROM o
),
scan AS (
  SELECT *, CAST(s - min(least(s, s - d)) OVER (
      PARTITION BY user_id, session_no, lifetime_purchases ORDER BY """ + order + """
      ROWS UNBOUNDED PRECEDING) AS BIGINT) AS open_cart
  FROM s
),
sess AS (
  SELECT user_id, session_no,
    CAST(count(*) FILTER (WHERE event IN ('VIEW_PRODUCT', 'SEARCH')) AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE event IN ('VIEW_PRODUCT', 'SEARCH')
                            AND category = 'Electronics') AS BIGINT) AS tech_views,
    CAST(count(*) FILTER (WHERE event = 'ADD_CART') AS BIGINT) AS cart_adds,
    greatest(coalesce(max(price) FILTER (WHERE event = 'PURCHASE'), 0.0), 0.0) AS max_purchase,
    count(*) FILTER (WHERE event = 'LOGOUT') > 0 AS closed
  FROM scan GROUP BY user_id, session_no
),
features AS (
  SELECT l.seq, l.user_id, l.session_no, l.ts, l.event_time, l.agent_type,
         s.views, s.tech_views, s.cart_adds, l.open_cart, s.max_purchase,
         l.lifetime_purchases
  FROM scan l JOIN sess s USING (user_id, session_no)
  WHERE l.event = 'LOGOUT'
),
labelled AS (
  SELECT *, list_filter([
      CASE WHEN cart_adds > 0 AND open_cart > 0
           THEN 'ALTA_INTENCION_COMPRA / ABANDONO_CARRITO' END,
      CASE WHEN lifetime_purchases >= 3 THEN 'CLIENTE_FRECUENTE' END,
      CASE WHEN max_purchase > 1500.0 THEN 'CLIENTE_PREMIUM' END,
      CASE WHEN views > 0 AND tech_views / views >= 0.6 THEN 'INTERESADO_TECNOLOGIA' END,
      CASE WHEN views >= 5 AND cart_adds = 0 THEN 'RIESGO_ABANDONO' END
    ], lambda x: x IS NOT NULL) AS labels
  FROM features
)"""


_SCAN = scan_cte()

SESSIONIZE_SQL = "WITH " + _SCAN + """
SELECT seq, user_id, ts, event, session_no FROM scan"""

CART_BALANCE_SQL = "WITH " + _SCAN + """
SELECT seq, user_id, session_no, open_cart FROM scan"""

LIFETIME_PURCHASES_SQL = "WITH " + _SCAN + """
SELECT seq, user_id, lifetime_purchases FROM scan"""

SESSION_VIEWS_SQL = "WITH " + _SCAN + """
SELECT user_id, session_no, views, tech_views, closed FROM sess"""

SESSION_CART_ADDS_SQL = "WITH " + _SCAN + """
SELECT user_id, session_no, cart_adds FROM sess"""

SESSION_MAX_PURCHASE_SQL = "WITH " + _SCAN + """
SELECT user_id, session_no, max_purchase FROM sess"""

SESSION_FEATURES_SQL = "WITH " + _SCAN + """
SELECT * FROM features"""

CART_ABANDONERS_SQL = "WITH " + _SCAN + """
SELECT seq, user_id, cart_adds, open_cart, 'ALTA_INTENCION_COMPRA / ABANDONO_CARRITO' AS label
FROM features WHERE cart_adds > 0 AND open_cart > 0"""

FREQUENT_BUYERS_SQL = "WITH " + _SCAN + """
SELECT seq, user_id, lifetime_purchases, 'CLIENTE_FRECUENTE' AS label
FROM features WHERE lifetime_purchases >= 3"""

PREMIUM_BUYERS_SQL = "WITH " + _SCAN + """
SELECT seq, user_id, max_purchase, 'CLIENTE_PREMIUM' AS label
FROM features WHERE max_purchase > 1500.0"""

CATEGORY_AFFINITY_SQL = "WITH " + _SCAN + """
SELECT seq, user_id, views, tech_views, 'INTERESADO_TECNOLOGIA' AS label
FROM features WHERE views > 0 AND tech_views / views >= 0.6"""

CHURN_RISK_SQL = "WITH " + _SCAN + """
SELECT seq, user_id, views, cart_adds, 'RIESGO_ABANDONO' AS label
FROM features WHERE views >= 5 AND cart_adds = 0"""

CLASSIFY_AUDIENCES_SQL = "WITH " + _SCAN + """
SELECT user_id, seq, agent_type, labels, array_to_string(labels, ' | ') AS audiencias,
       event_time AS timestamp
FROM labelled WHERE len(labels) > 0"""

AUDIENCE_SIZES_SQL = "WITH " + _SCAN + """,
aud AS (SELECT user_id, unnest(labels) AS label FROM labelled WHERE len(labels) > 0)
SELECT label, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM aud GROUP BY label"""

LABEL_COMBINATIONS_SQL = "WITH " + _SCAN + """
SELECT array_to_string(labels, ' | ') AS audiencias, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM labelled WHERE len(labels) > 0 GROUP BY 1"""

SESSION_FUNNEL_SQL = "WITH " + _SCAN + """,
funnel AS (
  SELECT user_id, session_no, min(ts) AS first_ts,
         count(*) FILTER (WHERE event IN ('VIEW_PRODUCT', 'SEARCH')) > 0 AS viewed,
         count(*) FILTER (WHERE event = 'ADD_CART') > 0 AS added,
         count(*) FILTER (WHERE event = 'PURCHASE') > 0 AS bought
  FROM scan GROUP BY user_id, session_no
)
SELECT to_timestamp(floor(epoch(first_ts) / 3600) * 3600) AS window_start,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE viewed) AS BIGINT) AS with_view,
       CAST(count(*) FILTER (WHERE added) AS BIGINT) AS with_cart_add,
       CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS with_purchase
FROM funnel GROUP BY 1"""

DAILY_AUDIENCE_SIZES_SQL = "WITH " + _SCAN + """,
aud AS (SELECT ts, user_id, unnest(labels) AS label FROM labelled WHERE len(labels) > 0)
SELECT to_timestamp(floor(epoch(ts) / 86400) * 86400) AS window_start, label,
       CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM aud GROUP BY 1, 2"""

AUDIENCE_MEMBERSHIP_JOB_SQL = "WITH " + _SCAN + """,
nth AS (
  SELECT *, row_number() OVER w AS n, lead(ts) OVER w AS next_ts FROM labelled
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
),
one AS (SELECT *, unnest(labels) AS label FROM nth),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY user_id, label ORDER BY n) AS run FROM one
)
SELECT arg_min(seq, n) AS seq, label, user_id, arg_min(ts, n) AS joined_at,
       arg_max_null(next_ts, n) AS left_at, CAST(count(*) AS BIGINT) AS sessions
FROM runs GROUP BY user_id, label, run"""

AUDIENCE_CORRECTIONS_JOB_SQL = """
WITH published AS (
  WITH """ + scan_cte(order="seq", where="true") + """
  SELECT seq, array_to_string(labels, ' | ') AS published FROM labelled
),
correct AS (
  WITH """ + _SCAN + """
  SELECT seq, user_id, agent_type, event_time AS timestamp, array_to_string(labels, ' | ') AS audiencias
  FROM labelled
)
SELECT seq, user_id, agent_type, timestamp, published, audiencias
FROM correct JOIN published USING (seq) WHERE published <> audiencias"""

AUDIENCE_OUTCOMES_JOB_SQL = "WITH " + _SCAN + """,
one AS (
  SELECT l.*, unnest(CASE WHEN len(labels) > 0 THEN labels ELSE ['(none)'] END) AS label FROM labelled l
  WHERE ts <= (SELECT max(ts) FROM ev) - INTERVAL 7 DAY
),
later AS (
  SELECT o.label, o.seq, o.user_id, o.ts, count(e.seq) > 0 AS returned,
    min(e.ts) FILTER (WHERE e.event = 'PURCHASE') AS purchase
  FROM one o LEFT JOIN ev e ON e.user_id = o.user_id AND (e.ts, e.seq) > (o.ts, o.seq) AND e.ts <= o.ts + INTERVAL 7 DAY
  GROUP BY ALL
)
SELECT label, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  avg(CAST(returned AS INTEGER)) AS returned_share, avg(CAST(purchase IS NOT NULL AS INTEGER)) AS bought_share,
  avg((epoch(purchase) - epoch(ts)) / 3600) AS hours_to_purchase
FROM later GROUP BY label"""
