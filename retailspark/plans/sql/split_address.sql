-- Line 1 split at its first space into number and street.
SELECT address_id, address_line1,
       CASE WHEN address_line1 IS NULL THEN NULL
            WHEN NOT contains(address_line1, ' ') THEN ''
            ELSE split_part(address_line1, ' ', 1) END AS address_no,
       CASE WHEN NOT contains(address_line1, ' ') THEN address_line1
            ELSE regexp_replace(address_line1, '^[^ ]* ', '') END AS address_street
FROM addresses
