-- The top five states of the latest order year beside the year before.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT state AS member,
         count(*) FILTER (WHERE year(order_date) = p.y) AS cn,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS v
  FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1) AND state IS NOT NULL GROUP BY state
),
k AS (
  SELECT CAST(row_number() OVER (ORDER BY c DESC, member ASC) AS INTEGER) AS rank, member, c, v,
         CASE WHEN v = 0 THEN 0.0 ELSE (c - v) / v * 100 END AS pct
  FROM a WHERE cn > 0
  QUALIFY rank <= 5
)
SELECT rank, member, c AS current_value, v AS previous_value, pct AS pct_change, CASE WHEN pct > 0 THEN 'up' ELSE 'down' END AS trend FROM k
