-- Monthly sales at the region, country, month and grand-total levels.
WITH base AS (
    SELECT last_day(CAST(s.order_ts AS DATE)) AS month, t.country_code, t.territory_name AS region,
           s.order_id, s.customer_id, s.total_due
    FROM sales_orders s LEFT JOIN territories t ON t.territory_id = s.territory_id
)
SELECT 'region' AS level, month, country_code, region, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, CAST(round(sum(total_due), 0) AS BIGINT) AS total_with_tax
FROM base GROUP BY month, country_code, region
UNION ALL
SELECT 'country', month, country_code, NULL, count(DISTINCT order_id), count(DISTINCT customer_id),
       CAST(round(sum(total_due), 0) AS BIGINT)
FROM base GROUP BY month, country_code
UNION ALL
SELECT 'month', month, NULL, NULL, count(DISTINCT order_id), count(DISTINCT customer_id),
       CAST(round(sum(total_due), 0) AS BIGINT)
FROM base GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(DISTINCT order_id), count(DISTINCT customer_id),
       CAST(round(sum(total_due), 0) AS BIGINT)
FROM base
