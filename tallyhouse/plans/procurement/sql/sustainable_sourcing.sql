-- uses: vendor_performance, vendor_esg_intervals
SELECT p.lifnr, bedat, count(*) AS item_count, count(*) FILTER (on_time) AS on_time_count,
    count(*) FILTER (otif) AS otif_count, count(*) FILTER (invoice_accurate) AS accurate_count,
    count(*) FILTER (rejected > 0) AS rejected_count, avg(cycle_days) AS lead_days, esg_score, valid_from, valid_to
FROM vendor_performance
JOIN purchase_items p USING (ebeln, ebelp)
LEFT JOIN vendor_esg_intervals s ON s.lifnr = p.lifnr AND bedat BETWEEN valid_from AND valid_to
WHERE p.lifnr IS NOT NULL
GROUP BY ALL
