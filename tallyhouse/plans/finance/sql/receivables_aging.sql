-- uses: booked_lines
SELECT bukrs, hwaer, kunnr, name1 AS customer_name,
    sum(if(augdt IS NULL, amount, 0)) AS receivable,
    sum(if(augdt IS NULL AND due >= '2025-07-01', amount, 0)) AS not_due,
    sum(if(augdt IS NULL AND due < '2025-07-01', amount, 0)) AS overdue,
    sum(if(augdt IS NULL AND due + 90 < '2025-07-01', amount, 0)) AS doubtful,
    sum(if(augdt > due, amount, 0)) AS cleared_late,
    sum(if(augdt <= due, amount, 0)) AS cleared_on_time,
    sum(if(umskz = 'D', amount, 0)) AS bad_debt,
    DATE '2025-07-01' - min(due) FILTER (augdt IS NULL AND due < '2025-07-01') AS max_days_in_arrears
FROM booked_lines l
LEFT JOIN business_partners ON partner_id = kunnr
WHERE l.koart = 'D' AND budat < '2025-07-01'
GROUP BY ALL
