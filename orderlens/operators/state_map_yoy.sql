-- Mapped states with both years' revenue and a change only where both are non-zero.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT state AS member,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS v
  FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1) AND state IS NOT NULL GROUP BY state
),
m AS (SELECT l.state_code, a.* FROM a JOIN state_lookup l ON l.state_name = a.member)
, r AS (SELECT *, CASE WHEN c = 0 OR v = 0 THEN NULL ELSE (c - v) / v * 100 END AS pct FROM m)
SELECT state_code, member AS state, c AS current_value, v AS previous_value, pct AS pct_change,
       CASE WHEN pct > 0 THEN 'up' ELSE 'down' END AS trend
FROM r
