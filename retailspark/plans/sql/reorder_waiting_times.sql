-- Kaplan-Meier estimate of the days until a customer orders again, per account type.
WITH days AS (
    SELECT DISTINCT customer_id, CAST(order_ts AS DATE) AS day FROM sales_orders WHERE customer_id IS NOT NULL
), waits AS (
    SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM days
), lasted AS (
    SELECT a.customer_type, next IS NOT NULL AS ended,
        coalesce(next, (SELECT CAST(max(order_ts) AS DATE) FROM sales_orders)) - day AS waited
    FROM waits LEFT JOIN accounts a USING (customer_id)
), ends AS (
    SELECT customer_type, waited, count(*) AS reordered FROM lasted WHERE ended GROUP BY ALL
), risks AS (
    SELECT e.customer_type, e.waited, e.reordered, count(*) AS at_risk
    FROM ends e JOIN lasted l ON l.customer_type IS NOT DISTINCT FROM e.customer_type AND l.waited >= e.waited
    GROUP BY ALL
)
SELECT customer_type, CAST(waited AS INTEGER) AS waited_days, at_risk, reordered,
    product(1 - reordered / at_risk) OVER (PARTITION BY customer_type ORDER BY waited) AS still_waiting
FROM risks
