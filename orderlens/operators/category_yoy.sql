-- The three standard categories against the year before, in fixed order.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
s(position, category) AS (VALUES (1, 'Furniture'), (2, 'Office Supplies'), (3, 'Technology')),
a AS (
  SELECT category,
         sum(revenue) FILTER (WHERE year(order_date) = p.y) AS c,
         sum(revenue) FILTER (WHERE year(order_date) = p.y - 1) AS v
  FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1) GROUP BY category
),
j AS (
  SELECT s.position, s.category, CAST(COALESCE(a.c, 0) AS DOUBLE) AS c, CAST(COALESCE(a.v, 0) AS DOUBLE) AS v
  FROM s LEFT JOIN a ON a.category = s.category
),
r AS (SELECT *, CASE WHEN v = 0 THEN NULL ELSE (c - v) / v * 100 END AS pct FROM j)
SELECT CAST(position AS INTEGER) AS position, category, c AS current_value, v AS previous_value, pct AS pct_change,
       CASE WHEN pct >= 0 OR (v = 0 AND c > 0) THEN 'up' ELSE 'down' END AS trend
FROM r
