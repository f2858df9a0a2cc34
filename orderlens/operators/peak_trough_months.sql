-- Highest and lowest revenue month of the latest order year; earliest month wins a tie.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
m AS (
  SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
  FROM order_rows, p WHERE year(order_date) = p.y GROUP BY 1
)
SELECT month, value,
       row_number() OVER (ORDER BY value DESC, month ASC) = 1 AS is_peak,
       row_number() OVER (ORDER BY value ASC, month ASC) = 1 AS is_trough
FROM m
