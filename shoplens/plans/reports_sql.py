"""Reference SQL (DuckDB dialect) for the report jobs in ``reports``."""

from shoplens.plans.audiences_sql import scan_cte
from shoplens.plans.history_sql import HOURLY_METRICS_SQL, _HOURLY, _USABLE, _windowed

METRIC_TRENDS_SQL = "WITH " + _HOURLY + """
SELECT c.window_start, c.total_events, c.active_users, c.conversion_pct,
       c.total_events - p.total_events AS total_events_change,
       c.active_users - p.active_users AS active_users_change,
       floor((c.conversion_pct - p.conversion_pct) * 10 + 0.5) / 10 AS conversion_change
FROM hm c LEFT JOIN hm p ON p.window_start = c.window_start - INTERVAL 1 HOUR"""

COMPARE_CAMPAIGNS_SQL = "WITH " + _USABLE + """,
tagged AS (
  SELECT DISTINCT e.seq, e.user_id, e.event, coalesce(c.name, '(none)') AS campaign
  FROM ev e LEFT JOIN campaign_calendar c ON e.ts >= c.starts_at AND e.ts < c.ends_at
),
per AS (
  SELECT campaign, CAST(count(*) AS BIGINT) AS events,
    CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
    CAST(count(*) FILTER (WHERE event = 'ADD_CART') AS BIGINT) AS add_cart,
    CAST(count(*) FILTER (WHERE event = 'PURCHASE') AS BIGINT) AS purchases
  FROM tagged GROUP BY campaign
),
conv AS (
  SELECT *, CASE WHEN add_cart = 0 THEN 0.0
                 ELSE floor(CAST(100 AS DOUBLE) * purchases / add_cart * 10 + 0.5) / 10 END AS conversion_pct
  FROM per
)
SELECT campaign, events, active_users, add_cart, purchases, conversion_pct,
  CASE WHEN campaign <> '(none)' THEN floor((conversion_pct - (
         SELECT conversion_pct FROM conv WHERE campaign = '(none)')) * 10 + 0.5) / 10 END
    AS lift_pct
FROM conv"""

PERIOD_SUMMARY_SQL = "WITH " + _USABLE + """,
tot AS (
  SELECT CAST(count(*) AS BIGINT) AS total_events,
    CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
    CAST(count(*) FILTER (WHERE event = 'ADD_CART') AS BIGINT) AS add_cart,
    CAST(count(*) FILTER (WHERE event = 'PURCHASE') AS BIGINT) AS purchases
  FROM ev
),
prod AS (
  SELECT product, CAST(count(*) AS BIGINT) AS n FROM ev
  WHERE event = 'PURCHASE' AND product IS NOT NULL GROUP BY product
  ORDER BY n DESC, product ASC LIMIT 5
),
city AS (
  SELECT coalesce(city, 'UNKNOWN') AS city, count(*) AS n FROM ev WHERE event = 'PURCHASE'
  GROUP BY 1
)
SELECT total_events, active_users, add_cart, purchases,
  CASE WHEN add_cart = 0 THEN 0.0
       ELSE floor(CAST(100 AS DOUBLE) * purchases / add_cart * 10 + 0.5) / 10 END AS conversion_pct,
  coalesce((SELECT list({'product': product, 'n': n} ORDER BY n DESC, product) FROM prod), [])
    AS top_purchased,
  coalesce((SELECT map_from_entries(list((city, floor(CAST(100 AS DOUBLE) * n / (SELECT sum(n) FROM city)
                                                * 10 + 0.5) / 10))) FROM city), MAP {})
    AS city_share
FROM tot"""

HIGH_INTENT_USERS_SQL = "WITH " + _USABLE + """
SELECT user_id, CAST(count(*) FILTER (WHERE event = 'ADD_CART') AS BIGINT) AS cart_adds,
       max(ts) FILTER (WHERE event = 'ADD_CART') AS last_add_ts
FROM ev
WHERE ts >= TIMESTAMPTZ '2026-03-28 18:00:00+00' AND ts < TIMESTAMPTZ '2026-03-29 00:00:00+00'
GROUP BY user_id
HAVING count(*) FILTER (WHERE event = 'ADD_CART') > 0
   AND count(*) FILTER (WHERE event = 'PURCHASE') = 0"""

FREQUENT_IN_WINDOW_SQL = "WITH " + _windowed(86400) + """
SELECT window_start, user_id, CAST(count(*) AS BIGINT) AS purchases FROM w
WHERE event = 'PURCHASE' GROUP BY ALL HAVING count(*) >= 3"""

OPEN_SESSIONS_AT_RISK_SQL = "WITH " + scan_cte() + """,
last AS (SELECT user_id, session_no, max(ts) AS last_ts FROM scan GROUP BY ALL)
SELECT s.user_id, s.session_no, s.views, l.last_ts
FROM sess s JOIN last l USING (user_id, session_no)
WHERE NOT s.closed AND s.views >= 5 AND s.cart_adds = 0"""

_ARRIVAL = scan_cte(order="seq", where="true")

USER_STATE_SNAPSHOT_SQL = "WITH " + _ARRIVAL + """,
last AS (
  SELECT user_id, arg_max_null(event, seq) AS event, arg_max_null(open_cart, seq) AS open_cart,
         arg_max_null(agent_type, seq) AS agent_type, max(lifetime_purchases) AS lifetime_purchases
  FROM scan GROUP BY user_id
)
SELECT l.user_id, coalesce(s.views, 0) AS views, coalesce(s.tech_views, 0) AS tech_views,
  coalesce(s.cart_adds, 0) AS cart_adds,
  CAST(CASE WHEN l.event = 'LOGOUT' THEN 0 ELSE l.open_cart END AS BIGINT) AS open_cart,
  coalesce(s.max_purchase, 0.0) AS max_purchase, l.lifetime_purchases, l.agent_type
FROM last l LEFT JOIN sess s ON s.user_id = l.user_id AND NOT s.closed"""

STREAM_AUDIENCES_SQL = "WITH " + _ARRIVAL + """
SELECT user_id, seq, agent_type, labels, array_to_string(labels, ' | ') AS audiencias,
       event_time AS timestamp
FROM labelled WHERE len(labels) > 0"""

INCREMENTAL_AUDIENCES_SQL = "WITH " + _ARRIVAL + """
SELECT l.user_id, l.seq, l.agent_type, l.labels, array_to_string(l.labels, ' | ') AS audiencias,
       l.event_time AS timestamp
FROM labelled l JOIN ev USING (seq)
WHERE len(l.labels) > 0 AND ev.arrival_ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00'"""

UPSERT_HOURLY_METRICS_SQL = HOURLY_METRICS_SQL

CAMPAIGN_PRODUCT_LIFT_SQL = "WITH " + _USABLE + """,
tagged AS (
  SELECT DISTINCT e.seq, e.product, coalesce(c.name, '(none)') AS campaign
  FROM ev e LEFT JOIN campaign_calendar c ON e.ts >= c.starts_at AND e.ts < c.ends_at
  WHERE e.event = 'PURCHASE' AND e.product IS NOT NULL
),
per AS (
  SELECT campaign, product, CAST(count(*) AS BIGINT) AS purchases FROM tagged GROUP BY ALL
),
shares AS (
  SELECT *, floor(CAST(100 AS DOUBLE) * purchases / sum(purchases) OVER (PARTITION BY campaign)
                  * 10 + 0.5) / 10 AS share_pct
  FROM per
)
SELECT s.campaign, s.product, s.purchases, s.share_pct,
  CASE WHEN s.campaign <> '(none)'
       THEN floor((s.share_pct - coalesce(b.share_pct, 0.0)) * 10 + 0.5) / 10 END
    AS share_lift_pct
FROM shares s LEFT JOIN shares b ON b.campaign = '(none)' AND b.product = s.product"""

PROFILE_CALIBRATION_JOB_SQL = "WITH " + scan_cte() + """,
act AS (
  SELECT s.*, f.agent_type AS profile, f.views,
    epoch(s.ts) - epoch(lag(s.ts) OVER (PARTITION BY s.user_id, s.session_no ORDER BY s.ts, s.seq)) AS wait
  FROM scan s JOIN features f USING (user_id, session_no) WHERE f.agent_type IS NOT NULL
),
one AS (
  SELECT profile, user_id, session_no, any_value(views) AS views, min(ts) AS first_ts,
    count(*) FILTER (WHERE event = 'ADD_CART') AS adds, count(*) FILTER (WHERE event = 'REMOVE_CART') AS removes,
    count(*) FILTER (WHERE event IN ('PURCHASE', 'PAYMENT_FAILED')) AS checkouts
  FROM act GROUP BY ALL
),
val AS (
  SELECT profile, 'views' AS kind, CAST(views AS DOUBLE) AS v FROM one
  UNION ALL SELECT profile, 'value', price FROM act WHERE event IN ('PURCHASE', 'PAYMENT_FAILED') AND price IS NOT NULL
  UNION ALL SELECT profile, 'wait', floor(wait) FROM act WHERE wait IS NOT NULL
),
nth AS (
  SELECT *, row_number() OVER (PARTITION BY profile, kind ORDER BY v) AS n, count(*) OVER (PARTITION BY profile, kind) AS m FROM val
),
ranks AS (
  SELECT profile, kind, max(v) FILTER (WHERE n = (m + 19) // 20) AS low, max(v) FILTER (WHERE n = (19 * m + 19) // 20) AS high
  FROM nth GROUP BY ALL
),
hours AS (
  SELECT profile, map_from_entries(list((h, n) ORDER BY h)) AS starts_by_hour
  FROM (SELECT profile, CAST(hour(first_ts) AS INTEGER) AS h, count(*) AS n FROM one GROUP BY ALL) GROUP BY profile
)
SELECT o.profile AS agent_type, CAST(count(*) AS BIGINT) AS sessions, count(*) / count(DISTINCT user_id) AS sessions_per_user,
  (SELECT CAST(low AS BIGINT) FROM ranks r WHERE r.profile = o.profile AND kind = 'views') AS views_low,
  (SELECT CAST(high AS BIGINT) FROM ranks r WHERE r.profile = o.profile AND kind = 'views') AS views_high,
  CAST(sum(adds) / nullif(sum(views), 0) AS DOUBLE) AS add_prob, CAST(sum(removes) / nullif(sum(adds), 0) AS DOUBLE) AS remove_prob,
  count(*) FILTER (WHERE adds > 0 AND checkouts > 0) / nullif(count(*) FILTER (WHERE adds > 0), 0) AS buy_prob,
  (SELECT low FROM ranks r WHERE r.profile = o.profile AND kind = 'value') AS value_low,
  (SELECT high FROM ranks r WHERE r.profile = o.profile AND kind = 'value') AS value_high,
  (SELECT CAST(low AS BIGINT) FROM ranks r WHERE r.profile = o.profile AND kind = 'wait') AS wait_low,
  (SELECT CAST(high AS BIGINT) FROM ranks r WHERE r.profile = o.profile AND kind = 'wait') AS wait_high,
  any_value(h.starts_by_hour) AS starts_by_hour
FROM one o JOIN hours h ON h.profile = o.profile GROUP BY o.profile"""

SCENARIO_CALIBRATION_JOB_SQL = "WITH " + scan_cte() + """,
one AS (
  SELECT user_id, session_no, min(ts) AS first_ts, count(*) FILTER (WHERE event = 'ADD_CART') > 0 AS added,
    count(*) FILTER (WHERE event IN ('PURCHASE', 'PAYMENT_FAILED')) > 0 AS paid
  FROM scan GROUP BY ALL
),
tagged AS (
  SELECT DISTINCT o.*, coalesce(c.name, '(none)') AS campaign
  FROM one o LEFT JOIN campaign_calendar c ON o.first_ts >= c.starts_at AND o.first_ts < c.ends_at
),
span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM scan),
edges AS (
  SELECT starts_at AS t FROM campaign_calendar UNION SELECT ends_at FROM campaign_calendar
  UNION SELECT lo FROM span UNION SELECT hi FROM span
),
piece AS (SELECT t AS a, lead(t) OVER (ORDER BY t) AS b FROM edges),
inside AS (SELECT epoch(b) - epoch(a) AS s, a FROM piece, span WHERE b IS NOT NULL AND a >= lo AND b <= hi),
hours AS (
  SELECT name AS campaign, sum(s) / 3600 AS h FROM (
    SELECT DISTINCT c.name, i.a, i.s FROM campaign_calendar c JOIN inside i ON i.a >= c.starts_at AND i.a < c.ends_at) GROUP BY name
  UNION ALL SELECT '(none)', sum(s) / 3600 FROM inside i
  WHERE NOT EXISTS (SELECT 1 FROM campaign_calendar c WHERE i.a >= c.starts_at AND i.a < c.ends_at)
),
ev_t AS (SELECT t.campaign, s.* FROM scan s JOIN tagged t USING (user_id, session_no)),
per AS (
  SELECT campaign, count(*) AS sessions,
    count(*) FILTER (WHERE added AND paid) / nullif(count(*) FILTER (WHERE added), 0) AS purchase
  FROM tagged GROUP BY campaign
),
paid AS (
  SELECT campaign, avg(price) AS value FROM ev_t WHERE event IN ('PURCHASE', 'PAYMENT_FAILED') GROUP BY campaign
),
fig AS (
  SELECT campaign, sessions, purchase, sessions / nullif(h, 0) AS frequency, value
  FROM per LEFT JOIN hours USING (campaign) LEFT JOIN paid USING (campaign)
),
cat AS (
  SELECT campaign, category, count(*) / sum(count(*)) OVER (PARTITION BY campaign) AS share
  FROM ev_t WHERE event IN ('SEARCH', 'VIEW_PRODUCT') AND category IS NOT NULL GROUP BY campaign, category
),
mult AS (
  SELECT c.campaign, map_from_entries(list((c.category, c.share / b.share))) AS category_mult
  FROM cat c JOIN cat b ON b.campaign = '(none)' AND b.category = c.category GROUP BY c.campaign
)
SELECT f.campaign, f.sessions, f.purchase / nullif(b.purchase, 0) AS purchase_mult,
  f.frequency / nullif(b.frequency, 0) AS frequency_mult, f.value / nullif(b.value, 0) AS value_mult, m.category_mult
FROM fig f LEFT JOIN fig b ON b.campaign = '(none)' LEFT JOIN mult m ON m.campaign = f.campaign
WHERE f.campaign <> '(none)'"""

CRAWLER_DETECTION_JOB_SQL = "WITH " + _USABLE + """,
gap AS (
  SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 4 HOUR, true) AS opens FROM ev
),
run AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY ts, opens DESC ROWS UNBOUNDED PRECEDING) AS run FROM gap
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS events
FROM run GROUP BY user_id, run HAVING max(ts) >= min(ts) + INTERVAL 24 HOUR"""
