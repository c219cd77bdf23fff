-- Per month and salesperson: distinct orders and customers, whole total and rank in the month.
WITH monthly AS (
    SELECT last_day(CAST(order_ts AS DATE)) AS month, salesperson_id,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           CAST(round(sum(total_due), 0) AS BIGINT) AS total_with_tax
    FROM sales_orders WHERE salesperson_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY total_with_tax DESC NULLS LAST) AS BIGINT) AS month_rank
FROM monthly
