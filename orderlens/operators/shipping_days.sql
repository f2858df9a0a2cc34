-- Days from order to shipment for every order line.
SELECT order_id, order_date, ship_date, CAST(ship_date - order_date AS INTEGER) AS shipping_days
FROM order_rows
