-- Distinct orders and customers and whole total due per month, country and channel.
SELECT last_day(CAST(s.order_ts AS DATE)) AS month, t.country_code, s.online_order,
       count(DISTINCT s.order_id) AS order_count, count(DISTINCT s.customer_id) AS customer_count,
       CAST(round(sum(s.total_due), 0) AS BIGINT) AS total_with_tax
FROM sales_orders s LEFT JOIN territories t ON t.territory_id = s.territory_id
GROUP BY 1, 2, 3
