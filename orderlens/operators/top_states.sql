-- The five states with the highest revenue in the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
v AS (
  SELECT state, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
  FROM order_rows, p WHERE year(order_date) = p.y AND state IS NOT NULL GROUP BY state
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, state ASC) AS INTEGER) AS rank, state, value FROM v QUALIFY rank <= 5
