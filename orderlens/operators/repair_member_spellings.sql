WITH stored AS (
  SELECT column_name, stored_value, count(*) AS lines,
         regexp_replace(stored_value, '^\s+|\s+$', '', 'g') AS spelling
  FROM (SELECT ship_mode, segment, city, state, region, category, sub_category FROM order_rows)
  UNPIVOT (stored_value FOR column_name IN (ship_mode, segment, city, state, region, category, sub_category))
  GROUP BY ALL
), best AS (
  SELECT column_name, lower(spelling) AS member,
         first(spelling ORDER BY held DESC, spelling) AS repaired_value
  FROM (SELECT column_name, spelling, sum(lines) AS held FROM stored GROUP BY ALL)
  GROUP BY ALL
)
SELECT s.column_name, s.stored_value, nullif(b.repaired_value, '') AS repaired_value, s.lines
FROM stored s JOIN best b ON b.column_name = s.column_name AND b.member = lower(s.spelling)
