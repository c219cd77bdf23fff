-- Customer sales over the current revision of each order.
WITH cur AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1
)
SELECT customer_id, count(order_id) AS order_count,
       CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax, max(order_ts) AS last_order_ts
FROM cur GROUP BY customer_id
