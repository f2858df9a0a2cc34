-- Order lines of the three standard categories, exact match.
SELECT * FROM order_rows WHERE category IN ('Furniture', 'Office Supplies', 'Technology')
