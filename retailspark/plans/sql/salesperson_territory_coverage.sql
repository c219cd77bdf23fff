-- Per month, territory and salesperson: orders, whole total, share of the territory's month, territories served.
WITH m AS (
    SELECT last_day(CAST(order_ts AS DATE)) AS month, territory_id, salesperson_id,
           count(DISTINCT order_id) AS order_count, sum(total_due) AS total
    FROM sales_orders GROUP BY 1, 2, 3),
served AS (
    SELECT salesperson_id, count(DISTINCT territory_id) AS territories_served FROM m GROUP BY 1)
SELECT m.month, m.territory_id, t.country_code, t.territory_name AS region, m.salesperson_id, m.order_count,
       CAST(round(m.total, 0) AS BIGINT) AS total_with_tax,
       CAST(m.total AS DOUBLE) / nullif(CAST(sum(m.total) OVER (PARTITION BY m.month, m.territory_id) AS DOUBLE), 0) AS territory_share,
       s.territories_served
FROM m
LEFT JOIN served s ON s.salesperson_id IS NOT DISTINCT FROM m.salesperson_id
LEFT JOIN territories t ON t.territory_id = m.territory_id
