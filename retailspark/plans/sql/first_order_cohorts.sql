-- Customers per first-order month and their spend in that month.
WITH rows AS (SELECT customer_id, order_ts, total_due FROM sales_orders WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, last_day(CAST(min(order_ts) AS DATE)) AS cohort_month FROM rows GROUP BY 1)
SELECT f.cohort_month, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(r.total_due) FILTER (WHERE last_day(CAST(r.order_ts AS DATE)) = f.cohort_month) AS DECIMAL(38, 4))
           AS first_month_total
FROM firsts f JOIN rows r ON r.customer_id = f.customer_id
GROUP BY f.cohort_month
