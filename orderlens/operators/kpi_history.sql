-- Headline metrics of every order year against the year before.
WITH a AS (
  SELECT year(order_date) AS y, sum(revenue) AS r, sum(quantity) AS q, sum(profit) AS pr,
         count(DISTINCT customer_id) AS c
  FROM order_rows WHERE order_date IS NOT NULL GROUP BY 1
),
m AS (
  SELECT cur.y, 'revenue' AS metric, CAST(COALESCE(cur.r, 0) AS DOUBLE) AS c, CAST(COALESCE(prev.r, 0) AS DOUBLE) AS v
  FROM a cur LEFT JOIN a prev ON prev.y = cur.y - 1
  UNION ALL SELECT cur.y, 'quantity', CAST(COALESCE(cur.q, 0) AS DOUBLE), CAST(COALESCE(prev.q, 0) AS DOUBLE)
  FROM a cur LEFT JOIN a prev ON prev.y = cur.y - 1
  UNION ALL SELECT cur.y, 'profit', CAST(COALESCE(cur.pr, 0) AS DOUBLE), CAST(COALESCE(prev.pr, 0) AS DOUBLE)
  FROM a cur LEFT JOIN a prev ON prev.y = cur.y - 1
  UNION ALL SELECT cur.y, 'customers', CAST(COALESCE(cur.c, 0) AS DOUBLE), CAST(COALESCE(prev.c, 0) AS DOUBLE)
  FROM a cur LEFT JOIN a prev ON prev.y = cur.y - 1
)
SELECT CAST(y AS INTEGER) AS year, metric, c AS current_value, v AS previous_value,
       CASE WHEN v = 0 THEN 0.0 ELSE (c - v) / v * 100 END AS pct_change
FROM m
