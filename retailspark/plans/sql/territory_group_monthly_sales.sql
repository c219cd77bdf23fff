-- Monthly sales per territory group with a running total per group.
WITH monthly AS (
    SELECT last_day(CAST(s.order_ts AS DATE)) AS month, t.territory_group,
           count(DISTINCT s.order_id) AS order_count, count(DISTINCT s.customer_id) AS customer_count,
           CAST(round(sum(s.total_due), 0) AS BIGINT) AS total_with_tax
    FROM sales_orders s LEFT JOIN territories t ON t.territory_id = s.territory_id
    GROUP BY 1, 2
)
SELECT *, CAST(sum(total_with_tax) OVER (PARTITION BY territory_group ORDER BY month) AS BIGINT) AS cumulative_total
FROM monthly
