-- The two gap-filled series paired by calendar month.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
m AS (
  SELECT year(order_date) AS y, month(order_date) AS mo, sum(revenue) AS r, sum(quantity) AS q, sum(profit) AS pr,
         count(DISTINCT customer_id) AS c
  FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1) GROUP BY 1, 2
),
rng AS (SELECT y, min(mo) AS lo, max(mo) AS hi FROM m GROUP BY y),
s AS (SELECT y, unnest(generate_series(lo, hi)) AS mo FROM rng),
f AS (
  SELECT s.y, s.mo, CAST(COALESCE(m.r, 0) AS DOUBLE) AS r, CAST(COALESCE(m.q, 0) AS BIGINT) AS q,
         CAST(COALESCE(m.pr, 0) AS DOUBLE) AS pr, CAST(COALESCE(m.c, 0) AS BIGINT) AS c
  FROM s LEFT JOIN m ON m.y = s.y AND m.mo = s.mo
),
l AS (
  SELECT y, mo, mo - min(mo) OVER (PARTITION BY y) + 1 AS pos, metric, val FROM (
    SELECT y, mo, 'revenue' AS metric, r AS val FROM f
    UNION ALL SELECT y, mo, 'quantity', CAST(q AS DOUBLE) FROM f
    UNION ALL SELECT y, mo, 'profit', pr FROM f
    UNION ALL SELECT y, mo, 'customers', CAST(c AS DOUBLE) FROM f
  )
)
, j AS (
  SELECT cur.metric, cur.mo, cur.val AS c, prev.val AS v
  FROM l cur JOIN l prev ON prev.metric = cur.metric AND prev.mo = cur.mo
  WHERE cur.y = (SELECT y FROM p) AND prev.y = (SELECT y FROM p) - 1
),
r AS (SELECT *, CASE WHEN v = 0 THEN NULL ELSE (c - v) / v * 100 END AS pct FROM j)
SELECT metric, CAST(mo AS INTEGER) AS month, c AS current_value, v AS previous_value, pct AS pct_change,
       CASE WHEN pct > 0 OR (v = 0 AND c > 0) THEN 'up' ELSE 'down' END AS trend
FROM r
