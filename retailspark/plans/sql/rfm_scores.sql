-- Recency, frequency and monetary scores 1 to 5 per customer.
WITH sales AS (
    SELECT customer_id, count(order_id) AS order_count,
           CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax, max(order_ts) AS last_order_ts
    FROM sales_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
scored AS (
    SELECT customer_id,
           (epoch_us((SELECT max(order_ts) FROM sales_orders)) - epoch_us(last_order_ts)) // 86400000000
               AS recency_days,
           order_count, total_with_tax
    FROM sales
)
SELECT customer_id, recency_days, order_count, total_with_tax,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY order_count ASC NULLS FIRST, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY total_with_tax ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
FROM scored
