-- Number of order lines of the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows)
SELECT CAST(p.y AS INTEGER) AS year,
       CAST((SELECT count(*) FROM order_rows WHERE year(order_date) = p.y) AS BIGINT) AS record_count
FROM p
