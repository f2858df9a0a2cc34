-- One raw line per group of copies (equal business text, NULLs equal): the first loaded.
SELECT source_file, line_no, CAST(loaded_at AS TIMESTAMP) AS loaded_at, order_id, order_date, ship_date, ship_mode,
       customer_id, customer_name, segment, city, state, region, category, sub_category, revenue, quantity, profit
FROM raw_order_rows
QUALIFY row_number() OVER (
  PARTITION BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city, state, region,
               category, sub_category, revenue, quantity, profit
  ORDER BY loaded_at, source_file, line_no) = 1
