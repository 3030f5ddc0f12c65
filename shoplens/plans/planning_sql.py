"""Reference SQL (DuckDB dialect) for the jobs in ``planning``."""

from shoplens.plans.audiences_sql import scan_cte
from shoplens.plans.history_sql import _USABLE

PRODUCT_RECOMMENDATIONS_JOB_SQL = "WITH " + _USABLE + """,
wants AS (SELECT DISTINCT user_id, product FROM ev WHERE event IN ('ADD_CART', 'PURCHASE') AND product IS NOT NULL),
n AS (SELECT product, count(*) AS n FROM wants GROUP BY product),
likeness AS (
  SELECT a.product, b.product AS other, count(*) / sqrt(any_value(na.n) * any_value(nb.n)) AS likeness
  FROM wants a JOIN wants b ON a.user_id = b.user_id AND a.product <> b.product
    JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product
  GROUP BY a.product, b.product
),
scores AS (
  SELECT w.user_id, l.other AS product, sum(l.likeness) AS score
  FROM wants w JOIN likeness l ON l.product = w.product
  WHERE NOT EXISTS (SELECT 1 FROM wants x WHERE x.user_id = w.user_id AND x.product = l.other)
  GROUP BY w.user_id, l.other
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product) AS INTEGER) AS rank FROM scores
)
SELECT user_id, rank, product, score FROM ranked WHERE rank <= 5"""

PURCHASE_ATTRIBUTION_JOB_SQL = "WITH " + scan_cte() + """,
buys AS (
  SELECT *, lag((ts, seq)) OVER (PARTITION BY user_id, product ORDER BY ts, seq) AS previous
  FROM scan WHERE event = 'PURCHASE' AND product IS NOT NULL
),
traced AS (
  SELECT b.seq, b.user_id, b.product, b.ts, CAST(count(t.seq) AS BIGINT) AS touches,
    CAST(count(DISTINCT t.session_no) AS BIGINT) AS sessions, min(t.ts) AS first_touch
  FROM buys b LEFT JOIN scan t ON t.user_id = b.user_id AND t.product = b.product
    AND t.event IN ('SEARCH', 'VIEW_PRODUCT', 'ADD_CART') AND (t.ts, t.seq) < (b.ts, b.seq)
    AND (b.previous IS NULL OR (t.ts, t.seq) > b.previous)
  GROUP BY b.seq, b.user_id, b.product, b.ts
)
SELECT *, coalesce((SELECT list(DISTINCT name ORDER BY name) FROM campaign_calendar
                    WHERE first_touch >= starts_at AND first_touch < ends_at), []) AS campaigns
FROM traced"""

WATERMARK_PLANNING_JOB_SQL = """WITH
ev AS (
  SELECT DISTINCT seq, topic, ts, arrival_ts FROM shop_events
  WHERE event IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
),
seen AS (
  SELECT *, max(ts) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest,
    time_bucket(INTERVAL 15 SECOND, ts) AS w
  FROM ev
),
judged AS (
  SELECT d.delay_minutes, s.topic, s.w,
    coalesce(s.w + INTERVAL 15 SECOND <= s.latest - to_minutes(d.delay_minutes), false) AS lost
  FROM seen s, (SELECT unnest([0, 1, 10, 60, 360]) AS delay_minutes) d
)
SELECT delay_minutes, topic, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE lost) AS BIGINT) AS dropped,
  CAST(count(DISTINCT w) FILTER (WHERE lost) AS BIGINT) AS damaged_windows
FROM judged GROUP BY delay_minutes, topic"""
