-- Every order line with the calendar year and month of its order date.
SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month
FROM order_rows
