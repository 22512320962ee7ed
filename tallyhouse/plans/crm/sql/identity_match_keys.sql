-- uses: live_records
WITH people AS (
    SELECT max(id) AS lead_id, industry AS segment_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS padding,
        regexp_replace(replace(record_name, '.', ''), padding, '', 'g') AS person,
        regexp_replace(email, padding, '', 'g') AS address,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        regexp_replace(postal_code, padding, '', 'g') AS postcode
    FROM live_records
    WHERE object_name = 'Lead' AND industry IN ('Media', 'Entertainment', 'Manufacturing')
    GROUP BY industry, record_name, email, phone, postal_code
), candidates AS (
    SELECT *, [person || ' ' || address, person || ' ' || digits, person || ' ' || postcode, address, digits] AS texts
    FROM people
)
SELECT lead_id, segment_name, [n FOR n IN range(1, 6) IF texts[n] IS NOT NULL][1] AS rule_no,
    sha1(lower(replace(texts[rule_no], 'İ', 'i' || chr(775)))) AS match_key
FROM candidates
