-- Four headline metrics of the latest order year against the year before.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
t AS (
  SELECT sum(revenue) FILTER (WHERE year(order_date) = p.y) AS cr,
         sum(revenue) FILTER (WHERE year(order_date) = p.y - 1) AS pr,
         sum(quantity) FILTER (WHERE year(order_date) = p.y) AS cq,
         sum(quantity) FILTER (WHERE year(order_date) = p.y - 1) AS pq,
         sum(profit) FILTER (WHERE year(order_date) = p.y) AS cp,
         sum(profit) FILTER (WHERE year(order_date) = p.y - 1) AS pp,
         count(DISTINCT customer_id) FILTER (WHERE year(order_date) = p.y) AS cc,
         count(DISTINCT customer_id) FILTER (WHERE year(order_date) = p.y - 1) AS pc
  FROM order_rows, p
),
m AS (
  SELECT 'revenue' AS metric, CAST(COALESCE(cr, 0) AS DOUBLE) AS c, CAST(COALESCE(pr, 0) AS DOUBLE) AS v FROM t
  UNION ALL SELECT 'quantity', CAST(COALESCE(cq, 0) AS DOUBLE), CAST(COALESCE(pq, 0) AS DOUBLE) FROM t
  UNION ALL SELECT 'profit', CAST(COALESCE(cp, 0) AS DOUBLE), CAST(COALESCE(pp, 0) AS DOUBLE) FROM t
  UNION ALL SELECT 'customers', CAST(COALESCE(cc, 0) AS DOUBLE), CAST(COALESCE(pc, 0) AS DOUBLE) FROM t
),
r AS (SELECT metric, c, v, CASE WHEN v = 0 THEN 0.0 ELSE (c - v) / v * 100 END AS pct FROM m)
SELECT metric, c AS current_value, v AS previous_value, pct AS pct_change,
       CASE WHEN pct > 0 THEN 'up' ELSE 'down' END AS trend
FROM r
