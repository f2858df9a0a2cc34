-- All ship modes of the latest order year ranked by revenue.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
v AS (
  SELECT ship_mode, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
  FROM order_rows, p WHERE year(order_date) = p.y AND ship_mode IS NOT NULL GROUP BY ship_mode
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, ship_mode ASC) AS INTEGER) AS rank, ship_mode, value FROM v
