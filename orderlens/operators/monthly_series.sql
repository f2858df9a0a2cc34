-- Gap-filled monthly series of four metrics for the latest order year and the year before.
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
)
SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, r AS revenue, q AS quantity, pr AS profit, c AS customers FROM f
