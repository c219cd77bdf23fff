-- Active and lapsed customers at the end of each month (brute force over months).
WITH rows AS (SELECT customer_id, order_ts FROM sales_orders WHERE customer_id IS NOT NULL),
months AS (
    SELECT last_day(m) AS month, last_day(m) + INTERVAL 1 DAY AS cut
    FROM (SELECT unnest(generate_series(date_trunc('month', min(order_ts)), date_trunc('month', max(order_ts)),
                                        INTERVAL 1 MONTH)) AS m FROM rows)
)
SELECT CAST(m.month AS DATE) AS month,
       count(DISTINCT r.customer_id) FILTER (WHERE r.order_ts >= m.cut - INTERVAL 365 DAY AND r.order_ts < m.cut) AS active,
       count(DISTINCT r.customer_id) FILTER (WHERE r.order_ts < m.cut)
         - count(DISTINCT r.customer_id) FILTER (WHERE r.order_ts >= m.cut - INTERVAL 365 DAY AND r.order_ts < m.cut)
           AS lapsed
FROM months m LEFT JOIN rows r ON r.order_ts < m.cut
GROUP BY m.month
