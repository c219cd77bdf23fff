-- Customers whose last order plus 365 days is strictly before the newest order.
WITH sales AS (
    SELECT customer_id, count(order_id) AS order_count,
           CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax,
           max(order_ts) AS last_order_ts
    FROM sales_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT s.customer_id, s.order_count, s.total_with_tax, s.last_order_ts
FROM sales s
WHERE s.last_order_ts + INTERVAL 365 DAY < (SELECT max(order_ts) FROM sales_orders)
