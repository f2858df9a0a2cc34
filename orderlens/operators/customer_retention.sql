-- Customers of the latest order year split by whether they ordered the year before.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
c AS (
  SELECT customer_id,
         max(CASE WHEN year(order_date) = p.y THEN 1 ELSE 0 END) AS cur,
         max(CASE WHEN year(order_date) = p.y - 1 THEN 1 ELSE 0 END) AS prev
  FROM order_rows, p
  WHERE year(order_date) IN (p.y, p.y - 1) AND customer_id IS NOT NULL
  GROUP BY customer_id
),
t AS (
  SELECT CAST(count(*) FILTER (WHERE cur = 1) AS BIGINT) AS customers,
         CAST(count(*) FILTER (WHERE prev = 1) AS BIGINT) AS previous_customers,
         CAST(count(*) FILTER (WHERE cur = 1 AND prev = 1) AS BIGINT) AS retained,
         CAST(count(*) FILTER (WHERE cur = 1 AND prev = 0) AS BIGINT) AS new,
         CAST(count(*) FILTER (WHERE cur = 0 AND prev = 1) AS BIGINT) AS lapsed
  FROM c
)
SELECT CAST((SELECT y FROM p) AS INTEGER) AS year, customers, previous_customers, retained, new, lapsed,
       CAST(retained AS DOUBLE) / NULLIF(CAST(previous_customers AS DOUBLE), 0) * 100 AS retention_pct
FROM t
