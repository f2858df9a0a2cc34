-- Calendar months over all years pooled.
SELECT CAST(month(order_date) AS INTEGER) AS month,
       CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT category) AS BIGINT) AS categories
FROM order_rows
WHERE order_date IS NOT NULL
GROUP BY 1
