-- Greatest order year.
SELECT CAST(max(year(order_date)) AS INTEGER) AS latest_year FROM order_rows
