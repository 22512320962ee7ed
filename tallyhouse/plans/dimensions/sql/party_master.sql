WITH address AS (
    SELECT partner_id, a
    FROM (SELECT partner_id, unnest(addresses) AS a, generate_subscripts(addresses, 1) AS place FROM business_partners)
    WHERE a.date_to = '9999-12-31'
    QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY a.date_from DESC NULLS LAST, place) = 1
)
SELECT partner_id, koart,
    coalesce(nullif(name1, ''), nullif(a.name1, '')) AS party_name,
    coalesce(nullif(land1, ''), nullif(a.country, '')) AS country,
    coalesce(nullif(pstlz, ''), nullif(a.post_code, '')) AS postcode,
    coalesce(nullif(ort01, ''), nullif(a.city, '')) AS city,
    coalesce(nullif(regio, ''), 'Other') AS area,
    nullif(concat_ws(' ', nullif(a.street, ''), nullif(a.house_num, '')), '') AS address_line
FROM business_partners
LEFT JOIN address USING (partner_id)
