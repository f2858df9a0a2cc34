-- Twelve rankings of the latest order year against the year before.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
o AS (SELECT order_rows.*, year(order_date) = p.y AS is_cur FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1)),
a AS (
  SELECT 'state' AS dimension, state AS member, count(*) FILTER (WHERE is_cur) AS cn,
         sum(revenue) FILTER (WHERE is_cur) AS cr, sum(revenue) FILTER (WHERE NOT is_cur) AS pr,
         sum(quantity) FILTER (WHERE is_cur) AS cq, sum(quantity) FILTER (WHERE NOT is_cur) AS pq,
         sum(profit) FILTER (WHERE is_cur) AS cp, sum(profit) FILTER (WHERE NOT is_cur) AS pp,
         count(DISTINCT customer_id) FILTER (WHERE is_cur) AS cc, count(DISTINCT customer_id) FILTER (WHERE NOT is_cur) AS pc
  FROM o WHERE state IS NOT NULL GROUP BY state
  UNION ALL
  SELECT 'segment', segment, count(*) FILTER (WHERE is_cur),
         sum(revenue) FILTER (WHERE is_cur), sum(revenue) FILTER (WHERE NOT is_cur),
         sum(quantity) FILTER (WHERE is_cur), sum(quantity) FILTER (WHERE NOT is_cur),
         sum(profit) FILTER (WHERE is_cur), sum(profit) FILTER (WHERE NOT is_cur),
         count(DISTINCT customer_id) FILTER (WHERE is_cur), count(DISTINCT customer_id) FILTER (WHERE NOT is_cur)
  FROM o WHERE segment IS NOT NULL GROUP BY segment
  UNION ALL
  SELECT 'ship_mode', ship_mode, count(*) FILTER (WHERE is_cur),
         sum(revenue) FILTER (WHERE is_cur), sum(revenue) FILTER (WHERE NOT is_cur),
         sum(quantity) FILTER (WHERE is_cur), sum(quantity) FILTER (WHERE NOT is_cur),
         sum(profit) FILTER (WHERE is_cur), sum(profit) FILTER (WHERE NOT is_cur),
         count(DISTINCT customer_id) FILTER (WHERE is_cur), count(DISTINCT customer_id) FILTER (WHERE NOT is_cur)
  FROM o WHERE ship_mode IS NOT NULL GROUP BY ship_mode
),
l AS (
  SELECT dimension, member, 'revenue' AS metric, CAST(COALESCE(cr, 0) AS DOUBLE) AS c, CAST(COALESCE(pr, 0) AS DOUBLE) AS v FROM a WHERE cn > 0
  UNION ALL SELECT dimension, member, 'quantity', CAST(COALESCE(cq, 0) AS DOUBLE), CAST(COALESCE(pq, 0) AS DOUBLE) FROM a WHERE cn > 0
  UNION ALL SELECT dimension, member, 'profit', CAST(COALESCE(cp, 0) AS DOUBLE), CAST(COALESCE(pp, 0) AS DOUBLE) FROM a WHERE cn > 0
  UNION ALL SELECT dimension, member, 'customers', CAST(cc AS DOUBLE), CAST(pc AS DOUBLE) FROM a WHERE cn > 0
),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dimension, metric ORDER BY c DESC, member ASC) AS INTEGER) AS rank,
         CASE WHEN v = 0 THEN 0.0 ELSE (c - v) / v * 100 END AS pct,
         0.7 * max(c) OVER (PARTITION BY dimension, metric) AS threshold
  FROM l
)
SELECT dimension, metric, rank, member, c AS current_value, v AS previous_value, pct AS pct_change,
       CASE WHEN pct > 0 THEN 'up' ELSE 'down' END AS trend, rank = 1 AS is_leader, threshold
FROM k
WHERE dimension <> 'state' OR rank <= 5
