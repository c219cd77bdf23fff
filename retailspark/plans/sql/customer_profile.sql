-- Accounts linked to a person, with full name and salutation.
SELECT a.customer_id, c.first_name, c.last_name,
       c.first_name || ' ' || c.last_name AS full_name,
       CASE WHEN c.title IS NOT NULL THEN c.title || ' ' || c.last_name
            ELSE 'Dear ' || c.last_name END AS addressing_title,
       c.email, c.phone, a.account_number, a.customer_type
FROM accounts a
JOIN account_contacts ac ON ac.customer_id = a.customer_id
JOIN contacts c ON c.contact_id = ac.contact_id
