-- Accounts inactive for over 1095 days, and the contacts and addresses that no other account uses.
WITH activity AS (
    SELECT a.customer_id,
        coalesce(max(o.order_ts), a.modified_ts) + INTERVAL 1095 DAY < (SELECT max(order_ts) FROM sales_orders) AS expired
    FROM accounts a LEFT JOIN sales_orders o USING (customer_id)
    GROUP BY a.customer_id, a.modified_ts
), persons AS (
    SELECT contact_id, coalesce(
        nullif(lower(regexp_replace(email, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), ''), 'contact ' || contact_id) AS person
    FROM contacts
)
SELECT 'accounts' AS table_name, customer_id AS record_id FROM activity WHERE expired
UNION ALL
SELECT 'contacts', contact_id FROM persons WHERE person IN (
    SELECT person FROM persons JOIN account_contacts USING (contact_id) JOIN activity USING (customer_id)
    GROUP BY person HAVING bool_and(expired))
UNION ALL
SELECT 'addresses', address_id FROM addresses WHERE address_id IN (
    SELECT address_id FROM account_addresses JOIN activity USING (customer_id) GROUP BY address_id HAVING bool_and(expired))
