-- Rows modified more than 30 days after their order time, per order month.
SELECT last_day(CAST(order_ts AS DATE)) AS month, count(*) AS late_rows,
       max((epoch_us(modified_ts) - epoch_us(order_ts)) // 86400000000) AS max_lag_days
FROM sales_orders
WHERE modified_ts > order_ts + INTERVAL 30 DAY
GROUP BY 1
