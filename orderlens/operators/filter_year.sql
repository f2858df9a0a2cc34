-- Order lines of the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows)
SELECT o.* FROM order_rows o, p WHERE year(o.order_date) = p.y
