WITH c AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit
  FROM order_rows
  WHERE year(order_date) = (SELECT max(year(order_date)) FROM order_rows) AND customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT row_number() OVER w AS rank, customer_id, orders, revenue::DOUBLE AS revenue, profit::DOUBLE AS profit,
  CASE WHEN sum(revenue) OVER () <> 0
    THEN (sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING))::DOUBLE / (sum(revenue) OVER ())::DOUBLE * 100 END AS running_share
FROM c
WINDOW w AS (ORDER BY revenue DESC, customer_id)
