-- Row, distinct-row, NULL-key and repeated-key counts of each loaded raw table.
SELECT 'accounts' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS distinct_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE customer_id IS NULL) - count(DISTINCT customer_id) AS repeated_key_rows
FROM accounts
UNION ALL
SELECT 'contacts' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS distinct_rows,
       count(*) FILTER (WHERE contact_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE contact_id IS NULL) - count(DISTINCT contact_id) AS repeated_key_rows
FROM contacts
UNION ALL
SELECT 'account_contacts' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM account_contacts)) AS distinct_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE customer_id IS NULL) - count(DISTINCT customer_id) AS repeated_key_rows
FROM account_contacts
UNION ALL
SELECT 'addresses' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM addresses)) AS distinct_rows,
       count(*) FILTER (WHERE address_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE address_id IS NULL) - count(DISTINCT address_id) AS repeated_key_rows
FROM addresses
UNION ALL
SELECT 'account_addresses' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM account_addresses)) AS distinct_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE customer_id IS NULL) - count(DISTINCT customer_id) AS repeated_key_rows
FROM account_addresses
UNION ALL
SELECT 'countries' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM countries)) AS distinct_rows,
       count(*) FILTER (WHERE country_code IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE country_code IS NULL) - count(DISTINCT country_code) AS repeated_key_rows
FROM countries
UNION ALL
SELECT 'provinces' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM provinces)) AS distinct_rows,
       count(*) FILTER (WHERE province_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE province_id IS NULL) - count(DISTINCT province_id) AS repeated_key_rows
FROM provinces
UNION ALL
SELECT 'territories' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM territories)) AS distinct_rows,
       count(*) FILTER (WHERE territory_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE territory_id IS NULL) - count(DISTINCT territory_id) AS repeated_key_rows
FROM territories
UNION ALL
SELECT 'tax_rates' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_rates)) AS distinct_rows,
       count(*) FILTER (WHERE tax_rate_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE tax_rate_id IS NULL) - count(DISTINCT tax_rate_id) AS repeated_key_rows
FROM tax_rates
UNION ALL
SELECT 'sales_orders' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) AS distinct_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE order_id IS NULL) - count(DISTINCT order_id) AS repeated_key_rows
FROM sales_orders
