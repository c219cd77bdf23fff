WITH feed AS (
    SELECT DISTINCT order_id, revision_number, last_day(CAST(order_ts AS DATE)) AS month,
           last_day(CAST(modified_ts AS DATE)) AS known_month, coalesce(total_due, 0) AS total_due
    FROM sales_orders
),
known_months AS (SELECT DISTINCT known_month FROM feed),
-- Every month end at which something became known, with all that was known by then.
states AS (
    SELECT k.known_month, f.month, f.total_due
    FROM known_months k JOIN feed f ON f.known_month <= k.known_month
    QUALIFY row_number() OVER (PARTITION BY k.known_month, f.order_id ORDER BY f.revision_number DESC) = 1
),
figures AS (SELECT month, known_month, count(*) AS order_count, sum(total_due) AS total_due FROM states GROUP BY ALL),
grid AS (
    SELECT m.month, k.known_month, coalesce(f.order_count, 0) AS order_count, coalesce(f.total_due, 0) AS total_due
    FROM (SELECT DISTINCT month FROM feed) m CROSS JOIN known_months k
    LEFT JOIN figures f ON f.month = m.month AND f.known_month = k.known_month
),
compared AS (
    SELECT *, lag(order_count, 1, 0) OVER w AS count_before, lag(total_due, 1, 0) OVER w AS total_before
    FROM grid WINDOW w AS (PARTITION BY month ORDER BY known_month)
)
SELECT month, known_month, order_count, total_due, total_due - total_before AS change
FROM compared WHERE order_count <> count_before OR total_due <> total_before
