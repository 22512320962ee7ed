-- uses: accounts_payable_lines
SELECT bukrs, hwaer, lifnr, name1 AS vendor_name,
    sum(if(due_date < '2025-07-01', posted, 0)) AS overdue,
    sum(posted) - overdue AS not_due,
    sum(if(due_date < '2025-07-01' AND augdt IS NULL, posted, 0)) AS open_overdue,
    sum(if(due_date BETWEEN '2025-07-01' AND '2025-07-15' AND augdt IS NULL, posted, 0)) AS upcoming,
    sum(if(augdt > due_date, posted, 0)) AS paid_late,
    sum(if(is_instalment, posted, 0)) AS instalments,
    sum(payable - posted) AS parked,
    count(DISTINCT belnr) FILTER (is_parked) AS parked_count,
    count(*) FILTER (is_blocked AND NOT is_parked) AS blocked_count,
    coalesce(sum(payable_eur) FILTER (due_date < '2025-07-01' AND NOT is_parked), 0) AS overdue_eur
FROM (SELECT *, if(is_parked, 0, payable) AS posted FROM accounts_payable_lines)
LEFT JOIN business_partners ON partner_id = lifnr
GROUP BY bukrs, hwaer, lifnr, name1
