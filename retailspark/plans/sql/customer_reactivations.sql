WITH times AS (SELECT DISTINCT customer_id, order_ts FROM sales_orders WHERE customer_id IS NOT NULL),
followed AS (SELECT *, lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS previous_order_ts FROM times)
SELECT customer_id, order_ts, previous_order_ts
FROM followed WHERE previous_order_ts + INTERVAL 365 DAY < order_ts
