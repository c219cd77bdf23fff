-- Customers of each cohort ordering again in each later month.
WITH rows AS (SELECT customer_id, last_day(CAST(order_ts AS DATE)) AS month FROM sales_orders WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM rows GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS n FROM firsts GROUP BY 1)
SELECT f.cohort_month,
       CAST((year(r.month) * 12 + month(r.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER)
           AS months_since,
       count(DISTINCT r.customer_id) AS active_customers,
       count(DISTINCT r.customer_id) / any_value(s.n) AS retention
FROM rows r JOIN firsts f ON f.customer_id = r.customer_id JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
