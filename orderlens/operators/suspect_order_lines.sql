WITH judged AS (
  SELECT *, revenue::DOUBLE / quantity AS unit_price
  FROM order_rows
  WHERE sub_category IS NOT NULL AND revenue IS NOT NULL AND quantity > 0
), medians AS (
  SELECT sub_category, median(unit_price) AS median_price FROM judged GROUP BY sub_category
)
SELECT order_id, order_date, customer_id, sub_category, revenue, quantity, unit_price, median_price
FROM judged JOIN medians USING (sub_category)
WHERE median_price > 0 AND unit_price > 20 * median_price
