-- Display text for every order line of the latest order year.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows)
SELECT order_id,
       CASE WHEN revenue IS NULL THEN '' ELSE '$' || format('{:,.2f}', CAST(round_even(revenue, 2) AS DOUBLE)) END AS revenue_label,
       CASE WHEN profit IS NULL THEN '' ELSE '$' || format('{:,.2f}', CAST(round_even(profit, 2) AS DOUBLE)) END AS profit_label,
       strftime(order_date, '%m/%d/%Y') AS order_date_label,
       strftime(ship_date, '%m/%d/%Y') AS ship_date_label,
       CAST(ship_date - order_date AS VARCHAR) || ' days' AS shipping_days_label
FROM order_rows, p
WHERE year(order_date) = p.y
