-- Validated report requests with the chosen metric's value against the year before.
WITH latest AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT year(order_date) AS y, sum(revenue) AS r, sum(quantity) AS q, sum(profit) AS pr, count(DISTINCT customer_id) AS c
  FROM order_rows WHERE order_date IS NOT NULL GROUP BY 1
),
vals AS (
  SELECT y, 'revenue' AS metric, CAST(COALESCE(r, 0) AS DOUBLE) AS val FROM a
  UNION ALL SELECT y, 'quantity', CAST(COALESCE(q, 0) AS DOUBLE) FROM a
  UNION ALL SELECT y, 'profit', CAST(COALESCE(pr, 0) AS DOUBLE) FROM a
  UNION ALL SELECT y, 'customers', CAST(c AS DOUBLE) FROM a
),
r AS (
  SELECT request_id,
         lower(trim(view)) AS v,
         CASE WHEN trim(year_text) IS NULL OR trim(year_text) = '' THEN (SELECT y FROM latest)
              WHEN regexp_full_match(trim(year_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(year_text) AS INTEGER) END AS y,
         CASE WHEN lower(trim(metric)) IS NULL OR lower(trim(metric)) = '' THEN 'revenue' ELSE lower(trim(metric)) END AS m
  FROM report_requests
),
s AS (
  SELECT *,
         CASE WHEN v IS NULL OR v NOT IN ('overview', 'insights', 'records') THEN 'bad_view'
              WHEN y IS NULL THEN 'bad_year'
              WHEN m NOT IN ('revenue', 'quantity', 'profit', 'customers') THEN 'bad_metric'
              ELSE 'ok' END AS status
  FROM r
),
j AS (
  SELECT s.*, CASE WHEN status = 'ok' THEN COALESCE(cur.val, 0) END AS c, CASE WHEN status = 'ok' THEN COALESCE(prev.val, 0) END AS pv
  FROM s
  LEFT JOIN vals cur ON cur.y = s.y AND cur.metric = s.m
  LEFT JOIN vals prev ON prev.y = s.y - 1 AND prev.metric = s.m
)
SELECT request_id,
       CASE WHEN v IN ('overview', 'insights', 'records') THEN v END AS view,
       CAST(y AS INTEGER) AS year,
       CASE WHEN m IN ('revenue', 'quantity', 'profit', 'customers') THEN m END AS metric,
       status, c AS current_value, pv AS previous_value,
       CASE WHEN status = 'ok' THEN CASE WHEN pv = 0 THEN 0.0 ELSE (c - pv) / pv * 100 END END AS pct_change
FROM j
