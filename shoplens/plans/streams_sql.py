"""Reference SQL (DuckDB) for the streaming jobs over ``shop_events``: they equal the
batch computation over the whole table."""

from shoplens.plans.history_sql import window_metrics_sql

STREAM_METRICS_SQL = window_metrics_sql(15, "arrival_ts", require_ts=False)

STREAM_ALERTS_SQL = "WITH m AS (" + window_metrics_sql(
    15, "arrival_ts", require_ts=False, alert_counts=True) + """)
SELECT window_start, 'low_conversion' AS alert, add_cart, purchases, payment_failed,
       conversion_pct
FROM m WHERE add_cart > 0 AND conversion_pct < 20.0
UNION ALL
SELECT window_start, 'payment_failures', add_cart, purchases, payment_failed, conversion_pct
FROM m WHERE payment_failed > 0 AND payment_failed >= purchases * 0.3"""

CART_REMINDER_JOB_SQL = """
WITH ev AS (
  SELECT DISTINCT seq, user_id, event, product, arrival_ts FROM shop_events
  WHERE user_id IS NOT NULL
    AND (event = 'PURCHASE' OR (event IN ('ADD_CART', 'REMOVE_CART') AND product IS NOT NULL))
),
part AS (
  SELECT *, CASE event WHEN 'ADD_CART' THEN 1 WHEN 'REMOVE_CART' THEN -1 ELSE 0 END AS d,
    count(*) FILTER (WHERE event = 'PURCHASE') OVER (
      PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS bought
  FROM ev
),
summed AS (
  SELECT *, sum(d) OVER (PARTITION BY user_id, bought, product ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS s
  FROM part WHERE d <> 0
),
held AS (
  SELECT *, CAST(s - min(least(s, s - d)) OVER (
      PARTITION BY user_id, bought, product ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n
  FROM summed
),
last AS (
  SELECT *, arrival_ts + INTERVAL 60 MINUTE AS due_ts,
    lead(arrival_ts) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq) AS next_ts
  FROM part WHERE d >= 0
),
carts AS (
  SELECT l.seq, l.user_id, l.due_ts, h.product, arg_max(h.n, (h.arrival_ts, h.seq)) AS n
  FROM last l JOIN held h ON h.user_id = l.user_id AND h.bought = l.bought AND h.arrival_ts <= l.due_ts
  WHERE l.event = 'ADD_CART' AND (l.next_ts IS NULL OR l.next_ts > l.due_ts)
  GROUP BY ALL
)
SELECT seq, user_id, due_ts, list({'product': product, 'n': n} ORDER BY product) AS items
FROM carts WHERE n > 0 GROUP BY seq, user_id, due_ts"""
