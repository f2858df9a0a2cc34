-- Revenue of every state with the leader flagged.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
v AS (
  SELECT state, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
  FROM order_rows, p WHERE year(order_date) = p.y AND state IS NOT NULL GROUP BY state
)
SELECT state AS member, value, row_number() OVER (ORDER BY value DESC, state ASC) = 1 AS is_leader FROM v
