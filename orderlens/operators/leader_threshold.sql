-- Revenue of every state beside a benchmark of 70% of the leader.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
v AS (
  SELECT state, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
  FROM order_rows, p WHERE year(order_date) = p.y AND state IS NOT NULL GROUP BY state
)
SELECT state AS member, value, 0.7 * max(value) OVER () AS threshold, value >= 0.7 * max(value) OVER () AS above FROM v
