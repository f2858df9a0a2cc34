-- Revenue of each standard category in the latest order year; 0 without rows.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
c(position, category) AS (VALUES (1, 'Furniture'), (2, 'Office Supplies'), (3, 'Technology')),
v AS (SELECT category, sum(revenue) AS s FROM order_rows, p WHERE year(order_date) = p.y GROUP BY category)
SELECT c.category, CAST(COALESCE(v.s, 0) AS DOUBLE) AS value
FROM c LEFT JOIN v ON v.category = c.category
