-- Every account labelled Active or Inactive against the newest order.
WITH last_orders AS (
    SELECT customer_id, max(order_ts) AS last_order_ts
    FROM sales_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT a.customer_id, l.last_order_ts,
       CASE WHEN l.last_order_ts >= (SELECT max(order_ts) FROM sales_orders) - INTERVAL 365 DAY
            THEN 'Active' ELSE 'Inactive' END AS customer_status
FROM accounts a LEFT JOIN last_orders l ON l.customer_id = a.customer_id
