-- Standard categories and regions against 1.2 times the largest current revenue.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
s(category) AS (VALUES ('Furniture'), ('Office Supplies'), ('Technology')),
ca AS (SELECT category, sum(revenue) AS c FROM order_rows, p WHERE year(order_date) = p.y GROUP BY category),
cat AS (SELECT 'category' AS dimension, s.category AS member, CAST(COALESCE(ca.c, 0) AS DOUBLE) AS c FROM s LEFT JOIN ca ON ca.category = s.category),
reg AS (
  SELECT 'region' AS dimension, region AS member,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c
  FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1) AND region IS NOT NULL GROUP BY region
),
u AS (SELECT * FROM cat UNION ALL SELECT * FROM reg)
SELECT dimension, member, c AS current_value,
       CASE WHEN max(c) OVER (PARTITION BY dimension) = 0 THEN NULL ELSE c / (1.2 * max(c) OVER (PARTITION BY dimension)) END AS share
FROM u
