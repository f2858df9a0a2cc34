-- Months of the latest order year beside the same month of the year before, no fill.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT month(order_date) AS m,
         count(*) FILTER (WHERE year(order_date) = p.y) AS cn,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c,
         count(*) FILTER (WHERE year(order_date) = p.y - 1) AS vn,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS v0
  FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1) GROUP BY 1
),
b AS (SELECT m, c, CASE WHEN vn > 0 THEN v0 END AS v FROM a WHERE cn > 0),
r AS (SELECT *, CASE WHEN v = 0 THEN NULL ELSE (c - v) / v * 100 END AS pct FROM b)
SELECT CAST(m AS INTEGER) AS month, strftime(make_date(2000, CAST(m AS INTEGER), 1), '%b') AS month_label,
       c AS current_value, v AS previous_value, pct AS pct_change,
       CASE WHEN pct > 0 OR (v = 0 AND c > 0) THEN 'up' ELSE 'down' END AS trend
FROM r
