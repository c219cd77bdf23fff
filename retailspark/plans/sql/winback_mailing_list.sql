-- Persons (contacts of one email) who accept promotions and stopped ordering over 365 days ago.
WITH keyed AS (
    SELECT *, nullif(lower(regexp_replace(email, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS bare,
        (modified_ts, contact_id) AS age
    FROM contacts
), people AS (
    SELECT bare, min(contact_id) AS contact_id, arg_max(email_promotion, age) AS email_promotion,
        arg_max(title, age) FILTER (regexp_replace(title, '[\s\x0B\x{85}\p{Z}]+', '', 'g') <> '') AS title,
        arg_max(last_name, age) FILTER (regexp_replace(last_name, '[\s\x0B\x{85}\p{Z}]+', '', 'g') <> '') AS last_name
    FROM keyed WHERE bare IS NOT NULL GROUP BY bare
), accounts_of AS (
    SELECT DISTINCT k.bare, a.customer_id FROM keyed k JOIN account_contacts a USING (contact_id)
), past AS (
    SELECT bare, max(order_ts) AS last_order_ts, round(sum(total_due), 3)::DECIMAL(38, 3) AS total_with_tax
    FROM accounts_of JOIN sales_orders USING (customer_id) GROUP BY bare
)
SELECT contact_id, bare AS email, coalesce(title || ' ', CASE WHEN title IS NULL THEN 'Dear ' END) || last_name AS salutation,
    last_order_ts, total_with_tax
FROM people JOIN past USING (bare)
WHERE email_promotion > 0 AND last_order_ts + INTERVAL 365 DAY < (SELECT max(order_ts) FROM sales_orders)
