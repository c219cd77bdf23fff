-- Order rows, distinct orders and whole total due per month, country and status group.
SELECT last_day(CAST(s.order_ts AS DATE)) AS month, t.country_code,
       CASE WHEN s.status IN (1, 2, 3, 4) THEN 'in progress'
            WHEN s.status = 5 THEN 'shipped'
            WHEN s.status = 6 THEN 'cancelled' END AS status_group,
       count(*) AS order_rows, count(DISTINCT s.order_id) AS order_count,
       CAST(round(sum(s.total_due), 0) AS BIGINT) AS total_with_tax
FROM sales_orders s LEFT JOIN territories t ON t.territory_id = s.territory_id
GROUP BY 1, 2, 3
