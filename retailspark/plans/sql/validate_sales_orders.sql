-- Failing order rows with the first failed rule.
SELECT s.order_id, s.revision_number, s.modified_ts,
       CASE WHEN s.customer_id IS NULL THEN 'null_customer'
            WHEN s.customer_id NOT IN (SELECT customer_id FROM accounts) THEN 'unknown_customer'
            WHEN s.total_due IS NULL THEN 'null_total'
            WHEN s.territory_id IS NOT NULL AND s.territory_id NOT IN (SELECT territory_id FROM territories)
                THEN 'unknown_territory' END AS reason
FROM sales_orders s
WHERE reason IS NOT NULL
