-- Child rows, orphan rows and orphan values per foreign-key style link.
SELECT 'account_contacts.customer_id->accounts' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)) AS orphan_values
FROM account_contacts c WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'account_contacts.contact_id->contacts' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.contact_id) FILTER (WHERE c.contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)) AS orphan_values
FROM account_contacts c WHERE c.contact_id IS NOT NULL
UNION ALL
SELECT 'account_addresses.customer_id->accounts' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)) AS orphan_values
FROM account_addresses c WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'account_addresses.address_id->addresses' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.address_id NOT IN (SELECT address_id FROM addresses WHERE address_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.address_id) FILTER (WHERE c.address_id NOT IN (SELECT address_id FROM addresses WHERE address_id IS NOT NULL)) AS orphan_values
FROM account_addresses c WHERE c.address_id IS NOT NULL
UNION ALL
SELECT 'addresses.province_id->provinces' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.province_id NOT IN (SELECT province_id FROM provinces WHERE province_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.province_id) FILTER (WHERE c.province_id NOT IN (SELECT province_id FROM provinces WHERE province_id IS NOT NULL)) AS orphan_values
FROM addresses c WHERE c.province_id IS NOT NULL
UNION ALL
SELECT 'provinces.country_code->countries' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.country_code NOT IN (SELECT country_code FROM countries WHERE country_code IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.country_code) FILTER (WHERE c.country_code NOT IN (SELECT country_code FROM countries WHERE country_code IS NOT NULL)) AS orphan_values
FROM provinces c WHERE c.country_code IS NOT NULL
UNION ALL
SELECT 'tax_rates.province_id->provinces' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.province_id NOT IN (SELECT province_id FROM provinces WHERE province_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.province_id) FILTER (WHERE c.province_id NOT IN (SELECT province_id FROM provinces WHERE province_id IS NOT NULL)) AS orphan_values
FROM tax_rates c WHERE c.province_id IS NOT NULL
UNION ALL
SELECT 'accounts.territory_id->territories' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.territory_id NOT IN (SELECT territory_id FROM territories WHERE territory_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.territory_id) FILTER (WHERE c.territory_id NOT IN (SELECT territory_id FROM territories WHERE territory_id IS NOT NULL)) AS orphan_values
FROM accounts c WHERE c.territory_id IS NOT NULL
UNION ALL
SELECT 'sales_orders.customer_id->accounts' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id NOT IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)) AS orphan_values
FROM sales_orders c WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'sales_orders.territory_id->territories' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.territory_id NOT IN (SELECT territory_id FROM territories WHERE territory_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.territory_id) FILTER (WHERE c.territory_id NOT IN (SELECT territory_id FROM territories WHERE territory_id IS NOT NULL)) AS orphan_values
FROM sales_orders c WHERE c.territory_id IS NOT NULL
