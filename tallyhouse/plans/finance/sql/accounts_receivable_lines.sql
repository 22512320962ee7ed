-- uses: booked_lines
SELECT belnr, bukrs, buzei, hwaer, kunnr, amount, due AS due_date,
    if(augdt IS NULL, DATE '2025-07-01' - due, NULL) AS days_in_arrears, augdt IS NULL AS is_receivable,
    is_receivable AND due >= '2025-07-01' AS is_not_due, is_receivable AND due < '2025-07-01' AS is_overdue,
    is_receivable AND due + 90 < '2025-07-01' AS is_doubtful, (augdt > due) IS TRUE AS is_cleared_late,
    (augdt <= due) IS TRUE AS is_cleared_on_time, (umskz = 'D') IS TRUE AS is_bad_debt
FROM booked_lines
WHERE koart = 'D' AND budat < '2025-07-01'
