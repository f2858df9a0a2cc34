-- Every order line with its order year, as stored in the year-partitioned folder.
SELECT *, CAST(year(order_date) AS INTEGER) AS year FROM order_rows
