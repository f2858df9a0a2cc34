-- Best and worst state of the latest order year; a state with rows only the year before counts 0.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT state AS member,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS v
  FROM order_rows, p
  WHERE year(order_date) IN (p.y, p.y - 1) AND state IS NOT NULL
  GROUP BY state
)
SELECT * FROM (SELECT 'best' AS kind, member AS state, c AS value FROM a ORDER BY c DESC, member ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst' AS kind, member AS state, c AS value FROM a ORDER BY c ASC, member ASC LIMIT 1)
