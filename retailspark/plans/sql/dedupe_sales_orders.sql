-- One row per distinct order row.
SELECT DISTINCT * FROM sales_orders
