-- Revenue of each state in the latest order year and the year before, absent side 0.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT state AS member,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS v
  FROM order_rows, p
  WHERE year(order_date) IN (p.y, p.y - 1) AND state IS NOT NULL
  GROUP BY state
)
SELECT member AS state, c AS current_value, v AS previous_value FROM a
