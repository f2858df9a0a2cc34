-- Shipping time per ship mode for the order lines of the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
o AS (
  SELECT ship_mode, CAST(ship_date - order_date AS INTEGER) AS d
  FROM order_rows, p
  WHERE year(order_date) = p.y AND ship_mode IS NOT NULL
)
SELECT ship_mode,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(d) AS BIGINT) AS dated_lines,
       avg(d) AS avg_days,
       CAST(min(d) AS INTEGER) AS min_days,
       CAST(max(d) AS INTEGER) AS max_days,
       CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS shipped_before_order
FROM o
GROUP BY ship_mode
