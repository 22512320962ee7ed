-- uses: booked_lines
SELECT belnr, bukrs, buzei, kunnr, due AS due_date, amount AS original,
    if(augdt IS NOT NULL, 0, amount + (
        SELECT coalesce(sum(p.amount), 0) FROM booked_lines p
        WHERE p.koart = 'D' AND p.rebzt = 'Z' AND p.bukrs = i.bukrs AND p.rebzg = i.belnr
    )) AS remaining,
    augdt IS NULL AND due < '2025-07-01' AS is_overdue,
    augdt IS NULL AND due + 90 < '2025-07-01' AS is_doubtful,
    if(is_overdue, DATE '2025-07-01' - due, NULL) AS days_overdue,
    if(augdt > due, augdt - due, NULL) AS days_late,
    augdt - bldat AS days_to_payment
FROM booked_lines i
WHERE koart = 'D' AND blart = 'RV'
