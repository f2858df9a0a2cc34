-- Each state's change under the four zero-base policies.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT state AS member,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS v
  FROM order_rows, p
  WHERE year(order_date) IN (p.y, p.y - 1) AND state IS NOT NULL
  GROUP BY state
)
SELECT member AS state, c AS current_value, v AS previous_value,
       CASE WHEN v = 0 THEN 0.0 ELSE (c - v) / v * 100 END AS pct_zero,
       CASE WHEN v = 0 THEN NULL ELSE (c - v) / v * 100 END AS pct_unguarded,
       CASE WHEN v = 0 OR c = 0 THEN NULL ELSE (c - v) / v * 100 END AS pct_both_nonzero,
       CASE WHEN v > 0 THEN (c - v) / v * 100 ELSE 0.0 END AS pct_positive_base
FROM a
