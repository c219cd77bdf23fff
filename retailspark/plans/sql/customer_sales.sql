-- Order rows, lifetime total (3 places) and last order time per customer id.
SELECT customer_id,
       count(order_id) AS order_count,
       CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax,
       max(order_ts) AS last_order_ts
FROM sales_orders
GROUP BY customer_id
