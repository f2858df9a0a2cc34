-- Order lines whose state has a postal code.
SELECT o.* FROM order_rows o WHERE o.state IN (SELECT state_name FROM state_lookup)
