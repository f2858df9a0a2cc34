-- Labelled records of the latest order year with the year's line count.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows),
o AS (SELECT order_rows.* FROM order_rows, p WHERE year(order_date) = p.y)
SELECT order_id, customer_name, customer_id,
       strftime(order_date, '%m/%d/%Y') AS order_date_label,
       strftime(ship_date, '%m/%d/%Y') AS ship_date_label,
       state, city, category, sub_category,
       CAST(ship_date - order_date AS INTEGER) AS shipping_days,
       segment, ship_mode,
       CASE WHEN revenue IS NULL THEN '' ELSE '$' || format('{:,.2f}', CAST(round_even(revenue, 2) AS DOUBLE)) END AS revenue_label,
       CASE WHEN profit IS NULL THEN '' ELSE '$' || format('{:,.2f}', CAST(round_even(profit, 2) AS DOUBLE)) END AS profit_label,
       CAST((SELECT count(*) FROM o) AS BIGINT) AS record_count
FROM o
