-- The three latest order years, newest first.
SELECT CAST(row_number() OVER (ORDER BY y DESC) AS INTEGER) AS position, CAST(y AS INTEGER) AS year
FROM (SELECT DISTINCT year(order_date) AS y FROM order_rows WHERE order_date IS NOT NULL)
QUALIFY position <= 3
