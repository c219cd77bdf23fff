-- The highest revision of each order id.
SELECT * FROM sales_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1
