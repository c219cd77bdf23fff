WITH cleaned AS (
    SELECT *, nullif(lower(regexp_replace(email, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS bare
    FROM contacts
),
keyed AS (SELECT *, coalesce(bare, 'contact ' || contact_id) AS person FROM cleaned),
filled AS (
    SELECT *, c.v AS value, c.k AS col
    FROM keyed, LATERAL (SELECT unnest([
        {'k': 'title', 'v': title}, {'k': 'first_name', 'v': first_name}, {'k': 'middle_name', 'v': middle_name},
        {'k': 'last_name', 'v': last_name}, {'k': 'phone', 'v': phone}]) AS c)
    WHERE regexp_replace(c.v, '[\s\x0B\x{85}\p{Z}]+', '', 'g') <> ''
),
newest AS (
    SELECT person, col, value FROM filled
    QUALIFY row_number() OVER (PARTITION BY person, col ORDER BY modified_ts DESC, contact_id DESC) = 1
),
promotion AS (
    SELECT person, email_promotion FROM keyed
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY modified_ts DESC, contact_id DESC) = 1
)
SELECT min(k.contact_id) AS contact_id,
       (SELECT value FROM newest n WHERE n.person = k.person AND col = 'title') AS title,
       (SELECT value FROM newest n WHERE n.person = k.person AND col = 'first_name') AS first_name,
       (SELECT value FROM newest n WHERE n.person = k.person AND col = 'middle_name') AS middle_name,
       (SELECT value FROM newest n WHERE n.person = k.person AND col = 'last_name') AS last_name,
       any_value(k.bare) AS email,
       (SELECT value FROM newest n WHERE n.person = k.person AND col = 'phone') AS phone,
       (SELECT email_promotion FROM promotion p WHERE p.person = k.person) AS email_promotion,
       count(*) AS merged_contacts,
       (SELECT count(*) FROM account_contacts a JOIN keyed m USING (contact_id) WHERE m.person = k.person) AS account_count
FROM keyed k
GROUP BY k.person
