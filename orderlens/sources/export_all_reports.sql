WITH y AS (SELECT max(year(order_date)) AS y FROM order_rows),
r AS (SELECT o.*, year(order_date) = y AS now FROM order_rows o, y WHERE year(order_date) IN (y, y - 1)),
m AS (
  SELECT 'total' AS report, 'all' AS member, * FROM r
  UNION ALL SELECT 'month', month(order_date)::VARCHAR, * FROM r
  UNION ALL SELECT 'state', state, * FROM r
  UNION ALL SELECT 'region', region, * FROM r
  UNION ALL SELECT 'category', category, * FROM r
  UNION ALL SELECT 'segment', segment, * FROM r
  UNION ALL SELECT 'ship_mode', ship_mode, * FROM r
), t AS (
  SELECT report, member, now, sum(revenue) AS revenue, sum(quantity) AS quantity, sum(profit) AS profit,
         count(DISTINCT customer_id) AS customers
  FROM m WHERE member IS NOT NULL GROUP BY ALL
), v AS (
  SELECT report, member, now, 'revenue' AS metric, revenue::DECIMAL(28,4) AS v FROM t
  UNION ALL SELECT report, member, now, 'quantity', quantity::DECIMAL(28,4) FROM t
  UNION ALL SELECT report, member, now, 'profit', profit::DECIMAL(28,4) FROM t
  UNION ALL SELECT report, member, now, 'customers', customers::DECIMAL(28,4) FROM t
), b AS (
  SELECT report, member, metric, coalesce(max(v) FILTER (now), 0)::DECIMAL(28,4) AS current_value,
         coalesce(max(v) FILTER (NOT now), 0)::DECIMAL(28,4) AS previous_value
  FROM v GROUP BY ALL
)
SELECT *, CASE WHEN previous_value = 0 THEN 0
               ELSE (current_value - previous_value)::DOUBLE / previous_value::DOUBLE * 100 END AS pct_change
FROM b
