WITH y AS (SELECT max(year(order_date)) AS y FROM order_rows),
t AS (
  SELECT sub_category,
         coalesce(sum(revenue) FILTER (year(order_date) = y), 0)::DOUBLE AS r1,
         coalesce(sum(revenue) FILTER (year(order_date) = y - 1), 0)::DOUBLE AS r0,
         coalesce(sum(quantity) FILTER (year(order_date) = y), 0)::DOUBLE AS q1,
         coalesce(sum(quantity) FILTER (year(order_date) = y - 1), 0)::DOUBLE AS q0
  FROM order_rows, y
  WHERE sub_category IS NOT NULL AND revenue IS NOT NULL AND quantity IS NOT NULL
    AND year(order_date) IN (y, y - 1)
  GROUP BY sub_category
)
SELECT sub_category, r1 AS current_revenue, r0 AS previous_revenue,
       CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * r0 / q0 ELSE r1 - r0 END AS volume_effect,
       CASE WHEN q0 > 0 AND q1 > 0 THEN r1 - q1 * r0 / q0 ELSE 0 END AS price_effect
FROM t
