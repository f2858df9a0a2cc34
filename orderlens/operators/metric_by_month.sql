-- Revenue per month of the latest order year, months with rows only.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows)
SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
FROM order_rows, p
WHERE year(order_date) = p.y
GROUP BY 1
