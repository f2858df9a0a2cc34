-- Revenue of each region against the year before; no change on a zero base, zero change is up.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT region AS member,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS v
  FROM order_rows, p
  WHERE year(order_date) IN (p.y, p.y - 1) AND region IS NOT NULL
  GROUP BY region
)
, r AS (SELECT member, c, v, CASE WHEN v = 0 THEN NULL ELSE (c - v) / v * 100 END AS pct FROM a)
SELECT member AS region, c AS current_value, v AS previous_value, pct AS pct_change,
       CASE WHEN pct >= 0 OR (v = 0 AND c > 0) THEN 'up' ELSE 'down' END AS trend
FROM r
