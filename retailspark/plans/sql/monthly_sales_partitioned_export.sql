-- The monthly sales report with its calendar year, as written to the export folders.
WITH monthly AS (
    SELECT last_day(CAST(s.order_ts AS DATE)) AS month, t.country_code, t.territory_name AS region,
           count(DISTINCT s.order_id) AS order_count,
           count(DISTINCT s.customer_id) AS customer_count,
           count(DISTINCT s.salesperson_id) AS salesperson_count,
           CAST(round(sum(s.total_due), 0) AS BIGINT) AS total_with_tax
    FROM sales_orders s LEFT JOIN territories t ON t.territory_id = s.territory_id
    GROUP BY 1, 2, 3
)
SELECT CAST(year(month) AS INTEGER) AS year, month, country_code, region, order_count, customer_count,
       salesperson_count, total_with_tax
FROM monthly
