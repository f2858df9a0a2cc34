WITH baskets AS (SELECT DISTINCT order_id, sub_category AS s FROM order_rows WHERE sub_category IS NOT NULL),
sizes AS (SELECT s, count(*) AS n FROM baskets GROUP BY s),
pairs AS (
  SELECT x.s AS a, y.s AS b, count(*) AS together
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.s < y.s
  GROUP BY ALL
)
SELECT a AS sub_category_a, b AS sub_category_b, together AS orders_together, sa.n AS orders_a, sb.n AS orders_b,
  together::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs JOIN sizes sa ON sa.s = a JOIN sizes sb ON sb.s = b
