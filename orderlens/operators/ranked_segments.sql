-- All segments of the latest order year ranked by revenue.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
v AS (
  SELECT segment, CAST(COALESCE(sum(revenue), 0) AS DOUBLE) AS value
  FROM order_rows, p WHERE year(order_date) = p.y AND segment IS NOT NULL GROUP BY segment
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, segment ASC) AS INTEGER) AS rank, segment, value FROM v
