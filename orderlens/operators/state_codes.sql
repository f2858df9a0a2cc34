-- Every distinct state in the order lines with its postal code, exact name match.
SELECT s.state, l.state_code
FROM (SELECT DISTINCT state FROM order_rows WHERE state IS NOT NULL) s
LEFT JOIN state_lookup l ON l.state_name = s.state
