-- Per-state average of each metric in the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
t AS (
  SELECT sum(revenue) AS r, sum(quantity) AS q, sum(profit) AS pr,
         count(DISTINCT customer_id) AS c, count(DISTINCT state) AS s
  FROM order_rows, p WHERE year(order_date) = p.y
)
SELECT 'revenue' AS metric, round_even(CAST(COALESCE(r, 0) AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0), 0) + 0.0 AS national_average FROM t
UNION ALL SELECT 'quantity', round_even(CAST(COALESCE(q, 0) AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0), 0) + 0.0 FROM t
UNION ALL SELECT 'profit', round_even(CAST(COALESCE(pr, 0) AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0), 0) + 0.0 FROM t
UNION ALL SELECT 'customers', CAST(c AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) FROM t
