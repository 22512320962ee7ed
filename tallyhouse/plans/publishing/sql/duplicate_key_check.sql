SELECT *, count(*) AS copies
FROM (
    SELECT 'stock_movements' AS table_name, mblnr AS key1, zeile AS key2, NULL AS key3,
    NULL AS key4 FROM stock_movements
    UNION ALL
    SELECT 'journal_lines', belnr, bukrs, buzei, rldnr FROM journal_lines
    UNION ALL
    SELECT 'web_events', property_id::VARCHAR, user_pseudo_id, event_timestamp::VARCHAR, event_name FROM web_events
)
GROUP BY ALL
HAVING copies > 1
