-- Records of the latest order year with shipping days.
WITH p AS (SELECT max(year(order_date)) AS y FROM order_rows)
SELECT order_id, customer_name, customer_id, order_date, ship_date, state, city, category, sub_category,
       CAST(ship_date - order_date AS INTEGER) AS shipping_days, segment, ship_mode, revenue, profit
FROM order_rows, p
WHERE year(order_date) = p.y
