-- uses: invoice_payment_status, booked_lines, cash_receipts, applied_receivables, day_rates
WITH rates AS (
    SELECT fcurr, rate_date, unnest(['EUR', 'USD']) AS tcurr, unnest([to_eur, to_usd]) AS rate FROM day_rates
), targets(target_currency) AS (
    VALUES ('EUR'), ('USD')
), invoiced AS (
    SELECT bukrs, s.kunnr, date_trunc('month', bldat)::DATE AS month_start, target_currency, count(*) AS invoices,
        sum(round(original * rate, 2)) AS billed, sum(round(remaining::DECIMAL(20, 6) * rate, 2)) AS unpaid,
        sum(round(remaining::DECIMAL(20, 6) * rate, 2)) FILTER (is_overdue) AS late,
        sum(round(remaining::DECIMAL(20, 6) * rate, 2)) FILTER (is_doubtful) AS in_doubt,
        count(augdt) / count(*) AS closed, avg(days_to_payment) AS days, count(rate) < count(*) AS unrated
    FROM invoice_payment_status s
    JOIN booked_lines USING (belnr, bukrs, buzei)
    CROSS JOIN targets
    LEFT JOIN rates ON fcurr = hwaer AND rate_date = budat AND tcurr = target_currency
    GROUP BY ALL
), receipts AS (
    SELECT *,
        (SELECT min(kunnr) FROM booked_lines l WHERE koart = 'D' AND blart = 'DZ' AND l.bukrs = r.bukrs
            AND l.belnr = r.receipt_no AND l.hwaer = r.hwaer AND l.budat = r.receipt_date) AS kunnr,
        (SELECT sum(applied) FROM applied_receivables a WHERE a.bukrs = r.bukrs AND a.receipt.receipt_no = r.receipt_no
            AND a.receipt.hwaer = r.hwaer AND a.receipt.receipt_date = r.receipt_date) AS total
    FROM cash_receipts r
), cashed AS (
    SELECT bukrs, kunnr, date_trunc('month', receipt_date)::DATE AS month_start, target_currency, count(*) AS receipts,
        sum(round(cash::DECIMAL(20, 6) * rate, 2)) AS paid_in, sum(round(total::DECIMAL(20, 6) * rate, 2)) AS used,
        count(rate) < count(*) AS unrated
    FROM receipts
    CROSS JOIN targets
    LEFT JOIN rates ON fcurr = hwaer AND rate_date = receipt_date AND tcurr = target_currency
    GROUP BY ALL
)
SELECT bukrs, kunnr, month_start, target_currency, name1 AS customer_name,
    coalesce(sum(invoices), 0)::BIGINT AS invoice_count, coalesce(sum(billed), 0) AS original,
    coalesce(sum(unpaid), 0) AS remaining, coalesce(sum(late), 0) AS overdue, coalesce(sum(in_doubt), 0) AS doubtful,
    max(closed) AS closed_share, max(days) AS mean_days_to_payment, coalesce(sum(receipts), 0)::BIGINT AS receipt_count,
    coalesce(sum(paid_in), 0) AS received, coalesce(sum(used), 0) AS applied, bool_or(unrated) AS incomplete
FROM (FROM invoiced UNION ALL BY NAME FROM cashed)
LEFT JOIN business_partners ON partner_id = kunnr
GROUP BY ALL
