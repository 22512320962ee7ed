-- The newest version of each CRM record, unless it is deleted or archived.
FROM (FROM crm_records QUALIFY recordstamp = max(recordstamp) OVER (PARTITION BY id))
WHERE is_deleted IS NOT TRUE AND is_archived IS NOT TRUE
