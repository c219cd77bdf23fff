WITH months AS (
    SELECT last_day(CAST(m AS DATE)) AS month, CAST(m AS TIMESTAMP) + INTERVAL 1 MONTH AS cut
    FROM (SELECT unnest(generate_series(date_trunc('month', min(order_ts)), date_trunc('month', max(order_ts)), INTERVAL 1 MONTH)) AS m
          FROM sales_orders)
),
known AS (
    SELECT m.month, m.cut, o.*
    FROM months m JOIN (SELECT DISTINCT * FROM sales_orders) o ON o.modified_ts < m.cut
    QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o.revision_number DESC) = 1
)
SELECT month, customer_id, count(*) AS order_count, sum(total_due) AS total_due, max(order_ts) AS last_order_ts,
       CASE WHEN max(order_ts) >= cut - INTERVAL 365 DAY THEN 'Active' ELSE 'Inactive' END AS customer_status
FROM known
WHERE order_ts < cut AND customer_id IS NOT NULL
GROUP BY month, cut, customer_id
