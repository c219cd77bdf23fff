-- Orders with several revisions: first and final amount and status.
WITH d AS (SELECT DISTINCT order_id, revision_number, total_due, status FROM sales_orders),
r AS (
    SELECT order_id, revision_number, total_due, status,
           row_number() OVER (PARTITION BY order_id ORDER BY revision_number) AS up,
           row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) AS down,
           count(DISTINCT revision_number) OVER (PARTITION BY order_id) AS revisions
    FROM d
)
SELECT f.order_id, f.revisions, f.total_due AS first_total_due, l.total_due AS final_total_due,
       l.total_due - f.total_due AS total_change, f.status AS first_status, l.status AS final_status
FROM r f JOIN r l ON l.order_id = f.order_id AND l.down = 1
WHERE f.up = 1 AND f.revisions >= 2
