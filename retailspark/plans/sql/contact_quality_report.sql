-- Completeness and cleanliness of linked contacts per account type as stored.
SELECT a.customer_type, count(*) AS linked,
       count(*) FILTER (WHERE c.first_name IS NULL) AS missing_first,
       count(*) FILTER (WHERE c.last_name IS NULL) AS missing_last,
       count(*) FILTER (WHERE c.email IS NULL) AS missing_email,
       count(*) FILTER (WHERE c.title = '') AS empty_title,
       count(*) FILTER (WHERE regexp_matches(coalesce(c.first_name, ''), '^[\s\x0B\x85\p{Z}]|[\s\x0B\x85\p{Z}]$')
                           OR regexp_matches(coalesce(c.last_name, ''), '^[\s\x0B\x85\p{Z}]|[\s\x0B\x85\p{Z}]$')) AS padded_names,
       count(*) FILTER (WHERE regexp_matches(coalesce(c.first_name, ''), '[^\x00-\x7F]')
                           OR regexp_matches(coalesce(c.last_name, ''), '[^\x00-\x7F]')) AS non_ascii_names
FROM accounts a
JOIN account_contacts ac ON ac.customer_id = a.customer_id
JOIN contacts c ON c.contact_id = ac.contact_id
GROUP BY a.customer_type
