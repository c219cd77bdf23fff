-- Customers with a total of at least 2500 or at least five order rows.
WITH sales AS (
    SELECT customer_id, count(order_id) AS order_count,
           CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax
    FROM sales_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, order_count, total_with_tax
FROM sales
WHERE total_with_tax >= 2500 OR order_count >= 5
