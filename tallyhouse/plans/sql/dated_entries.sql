-- Usable quotes and factor entries with the day on which they start.
SELECT *, try_strptime((99999999 - try_cast(gdatu AS BIGINT))::VARCHAR, '%Y%m%d')::DATE AS starts
FROM config_entries
WHERE (tabname = 'tcurf' OR (tabname = 'tcurr' AND ukurs <> 0))
    AND starts IS NOT NULL AND kurst IS NOT NULL AND fcurr IS NOT NULL AND tcurr IS NOT NULL
