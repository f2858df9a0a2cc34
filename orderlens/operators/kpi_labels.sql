-- Headline card text for the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
t AS (
  SELECT CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS cr,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS pr,
         CAST(COALESCE(sum(quantity) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS cq,
         CAST(COALESCE(sum(quantity) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS pq,
         CAST(COALESCE(sum(profit) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS cp,
         CAST(COALESCE(sum(profit) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS pp,
         CAST(count(DISTINCT customer_id) FILTER (WHERE year(order_date) = p.y) AS DOUBLE) AS cc,
         CAST(count(DISTINCT customer_id) FILTER (WHERE year(order_date) = p.y - 1) AS DOUBLE) AS pc
  FROM order_rows, p
),
x AS (
  SELECT *,
         CASE WHEN pr = 0 THEN 0.0 ELSE (cr - pr) / pr * 100 END AS rch,
         CASE WHEN pq = 0 THEN 0.0 ELSE (cq - pq) / pq * 100 END AS qch,
         CASE WHEN pp = 0 THEN 0.0 ELSE (cp - pp) / pp * 100 END AS pch,
         CASE WHEN pc = 0 THEN 0.0 ELSE (cc - pc) / pc * 100 END AS cch
  FROM t
)
SELECT '$' || format('{:,.0f}', round_even(cr / 1000.0, 0) + 0.0) || 'K' AS revenue_label,
       format('{:,.0f}', round_even(cq, 0) + 0.0) AS quantity_label,
       '$' || format('{:,.0f}', round_even(cp / 1000.0, 0) + 0.0) || 'K' AS profit_label,
       format('{:,.0f}', round_even(cc, 0) + 0.0) AS customers_label,
       replace(format('{:.2f}', round_even(rch, 2) + 0.0), ',', '') || '%' AS revenue_change_label,
       replace(format('{:.2f}', round_even(qch, 2) + 0.0), ',', '') || '%' AS quantity_change_label,
       replace(format('{:.2f}', round_even(pch, 2) + 0.0), ',', '') || '%' AS profit_change_label,
       replace(format('{:.2f}', round_even(cch, 2) + 0.0), ',', '') || '%' AS customers_change_label
FROM x
