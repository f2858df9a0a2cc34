-- Revenue per month of the latest order year beside the mean over months with rows.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
m AS (
  SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
  FROM order_rows, p WHERE year(order_date) = p.y GROUP BY 1
)
SELECT month, value, avg(value) OVER () AS monthly_average FROM m
