-- Accounts with no order row.
SELECT a.customer_id, a.account_number, a.customer_type, a.territory_id
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM sales_orders s WHERE s.customer_id = a.customer_id)
