-- Headline totals of the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows)
SELECT CAST(p.y AS INTEGER) AS year,
       CAST(COALESCE(sum(o.revenue), 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(sum(o.quantity), 0) AS BIGINT) AS quantity,
       CAST(COALESCE(sum(o.profit), 0) AS DOUBLE) AS profit,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT o.state) AS BIGINT) AS states
FROM p LEFT JOIN order_rows o ON year(o.order_date) = p.y
GROUP BY p.y
