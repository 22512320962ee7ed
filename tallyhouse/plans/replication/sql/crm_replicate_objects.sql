-- uses: live_records
WITH members AS (
    SELECT *, if(json_valid(custom_fields), custom_fields, '{}') AS custom, json_keys(custom) AS names
    FROM live_records
)
SELECT id, object_name, record_name, status, systemmodstamp,
    json_extract_string(custom, [name FOR name IN names IF lower(name) = 'tier__c'][1]) AS tier__c,
    json_extract_string(custom, [name FOR name IN names IF lower(name) = 'score__c'][1]) AS score__c
FROM members
