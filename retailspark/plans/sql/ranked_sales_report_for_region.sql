-- The ranked report for the Northwest region, windows after the filter.
WITH monthly AS (
    SELECT last_day(CAST(s.order_ts AS DATE)) AS month, t.country_code, t.territory_name AS region,
           count(DISTINCT s.order_id) AS order_count,
           count(DISTINCT s.customer_id) AS customer_count,
           count(DISTINCT s.salesperson_id) AS salesperson_count,
           CAST(round(sum(s.total_due), 0) AS BIGINT) AS total_with_tax
    FROM sales_orders s LEFT JOIN territories t ON t.territory_id = s.territory_id
    GROUP BY 1, 2, 3
),
kept AS (SELECT * FROM monthly WHERE region = 'Northwest')
SELECT *,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY total_with_tax DESC NULLS LAST) AS BIGINT)
           AS country_sales_rank,
       CAST(sum(total_with_tax) OVER (PARTITION BY country_code ORDER BY month) AS BIGINT) AS cumulative_total
FROM kept
ORDER BY month DESC
