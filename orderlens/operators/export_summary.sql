-- One export record of the latest order year; changes only over a positive base.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
t AS (
  SELECT CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS cr,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS pr,
         CAST(COALESCE(sum(quantity) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS cq,
         CAST(COALESCE(sum(quantity) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS pq,
         CAST(COALESCE(sum(profit) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS cp,
         CAST(COALESCE(sum(profit) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS pp,
         CAST(count(DISTINCT customer_id) FILTER (WHERE year(order_date) = p.y) AS DOUBLE) AS cc,
         CAST(count(DISTINCT customer_id) FILTER (WHERE year(order_date) = p.y - 1) AS DOUBLE) AS pc,
         max(p.y) AS y
  FROM p LEFT JOIN order_rows ON true
)
SELECT CAST(y AS INTEGER) AS year, 'revenue' AS metric,
       CAST(cc AS BIGINT) AS total_customers, cr AS total_revenue, CAST(cq AS BIGINT) AS total_quantity, cp AS total_profit,
       CASE WHEN pr > 0 THEN (cr - pr) / pr * 100 ELSE 0.0 END AS revenue_change,
       CASE WHEN pq > 0 THEN (cq - pq) / pq * 100 ELSE 0.0 END AS quantity_change,
       CASE WHEN pc > 0 THEN (cc - pc) / pc * 100 ELSE 0.0 END AS customers_change,
       CASE WHEN pp > 0 THEN (cp - pp) / pp * 100 ELSE 0.0 END AS profit_change
FROM t
