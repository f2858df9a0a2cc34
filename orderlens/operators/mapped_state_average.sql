-- Mean current revenue over mapped states, zero-valued states included.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
a AS (
  SELECT state AS member,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y), 0) AS DOUBLE) AS c,
         CAST(COALESCE(sum(revenue) FILTER (WHERE year(order_date) = p.y - 1), 0) AS DOUBLE) AS v
  FROM order_rows, p WHERE year(order_date) IN (p.y, p.y - 1) AND state IS NOT NULL GROUP BY state
),
m AS (SELECT l.state_code, a.* FROM a JOIN state_lookup l ON l.state_name = a.member)
SELECT CAST(count(*) AS BIGINT) AS map_states, avg(c) AS mapped_average FROM m
