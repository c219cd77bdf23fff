-- Per order month: checked and unchecked rows, rows whose total differs from its parts, largest difference.
WITH d AS (
    SELECT last_day(CAST(order_ts AS DATE)) AS month,
           subtotal IS NOT NULL AND tax_amt IS NOT NULL AND freight IS NOT NULL AND total_due IS NOT NULL AS complete,
           abs(total_due - (subtotal + tax_amt + freight)) AS diff
    FROM sales_orders)
SELECT month, count(*) FILTER (WHERE complete) AS checked_rows,
       count(*) FILTER (WHERE NOT complete) AS unchecked_rows,
       count(*) FILTER (WHERE diff <> 0) AS mismatched_rows,
       max(diff) FILTER (WHERE diff <> 0) AS max_abs_difference
FROM d GROUP BY 1
