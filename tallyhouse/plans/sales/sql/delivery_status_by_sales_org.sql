-- uses: sales_items
SELECT vkorg, vbtyp = 'T' AS is_return,
    CASE gbsta WHEN 'A' THEN 'Not yet Processed' WHEN 'B' THEN 'Partially Processed'
        WHEN 'C' THEN 'Completely Processed' ELSE 'Not relevant' END AS processing,
    count(*) AS item_count, coalesce(sum(menge), 0) AS quantity, count(podat) AS proven_count,
    count(*) FILTER (podat IS NULL AND lfdat < '2025-07-01') AS overdue_count
FROM sales_items
WHERE vbtyp IN ('J', 'T')
GROUP BY ALL
