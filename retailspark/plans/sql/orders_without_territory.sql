-- Monthly audit of order rows with a NULL or unknown territory.
SELECT last_day(CAST(order_ts AS DATE)) AS month,
       CASE WHEN territory_id IS NULL THEN 'null_territory' ELSE 'unknown_territory' END AS reason,
       count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(total_due) AS DECIMAL(38, 4)) AS total_due
FROM sales_orders
WHERE territory_id IS NULL OR territory_id NOT IN (SELECT territory_id FROM territories)
GROUP BY 1, 2
