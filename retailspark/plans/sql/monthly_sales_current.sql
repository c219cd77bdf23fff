-- Monthly sales over the current revision of each order.
WITH cur AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1
)
SELECT last_day(CAST(s.order_ts AS DATE)) AS month, t.country_code, t.territory_name AS region,
       count(DISTINCT s.order_id) AS order_count, count(DISTINCT s.customer_id) AS customer_count,
       count(DISTINCT s.salesperson_id) AS salesperson_count,
       CAST(round(sum(s.total_due), 0) AS BIGINT) AS total_with_tax
FROM cur s LEFT JOIN territories t ON t.territory_id = s.territory_id
GROUP BY 1, 2, 3
