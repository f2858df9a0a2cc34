-- Four metrics by every report dimension for the latest order year and the year before.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
o AS (SELECT * FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1)),
b AS (
  SELECT year(order_date) AS y, 'month' AS dim, CAST(month(order_date) AS VARCHAR) AS mem,
         sum(revenue) AS r, sum(quantity) AS q, sum(profit) AS pr, count(DISTINCT customer_id) AS c
  FROM o GROUP BY 1, 2, 3
  UNION ALL SELECT year(order_date), 'state', state, sum(revenue), sum(quantity), sum(profit), count(DISTINCT customer_id) FROM o GROUP BY 1, 2, 3
  UNION ALL SELECT year(order_date), 'segment', segment, sum(revenue), sum(quantity), sum(profit), count(DISTINCT customer_id) FROM o GROUP BY 1, 2, 3
  UNION ALL SELECT year(order_date), 'ship_mode', ship_mode, sum(revenue), sum(quantity), sum(profit), count(DISTINCT customer_id) FROM o GROUP BY 1, 2, 3
  UNION ALL SELECT year(order_date), 'region', region, sum(revenue), sum(quantity), sum(profit), count(DISTINCT customer_id) FROM o GROUP BY 1, 2, 3
  UNION ALL SELECT year(order_date), 'category', category, sum(revenue), sum(quantity), sum(profit), count(DISTINCT customer_id) FROM o GROUP BY 1, 2, 3
)
SELECT CAST(y AS INTEGER) AS year, dim AS dimension, mem AS member, 'revenue' AS metric, CAST(COALESCE(r, 0) AS DOUBLE) AS value FROM b WHERE mem IS NOT NULL
UNION ALL SELECT CAST(y AS INTEGER), dim, mem, 'quantity', CAST(COALESCE(q, 0) AS DOUBLE) FROM b WHERE mem IS NOT NULL
UNION ALL SELECT CAST(y AS INTEGER), dim, mem, 'profit', CAST(COALESCE(pr, 0) AS DOUBLE) FROM b WHERE mem IS NOT NULL
UNION ALL SELECT CAST(y AS INTEGER), dim, mem, 'customers', CAST(c AS DOUBLE) FROM b WHERE mem IS NOT NULL
