-- The newest order time in the feed.
SELECT max(order_ts) AS as_of FROM sales_orders
