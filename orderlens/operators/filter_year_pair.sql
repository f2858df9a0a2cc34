-- Order lines of the latest order year and the year before, tagged by period.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows)
SELECT CASE WHEN year(o.order_date) = p.y THEN 'current' ELSE 'previous' END AS period, o.*
FROM order_rows o, p
WHERE year(o.order_date) IN (p.y, p.y - 1)
