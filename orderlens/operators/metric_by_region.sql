-- Revenue per region in the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows)
SELECT region, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
FROM order_rows, p
WHERE year(order_date) = p.y AND region IS NOT NULL
GROUP BY region
