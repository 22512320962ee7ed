-- uses: invoice_payment_status, booked_lines, day_rates
WITH rated AS (
    SELECT s.*, bldat, augdt, target_currency, if(target_currency = 'EUR', to_eur, to_usd) AS rate,
        round(original * rate, 2) AS invoiced, round(remaining::DECIMAL(20, 6) * rate, 2) AS unpaid
    FROM invoice_payment_status s
    JOIN booked_lines USING (belnr, bukrs, buzei)
    LEFT JOIN day_rates ON fcurr = hwaer AND rate_date = budat
    CROSS JOIN (VALUES ('EUR'), ('USD')) targets(target_currency)
)
SELECT bukrs, bldat AS invoice_date, target_currency, count(*) AS invoice_count,
    coalesce(sum(invoiced), 0) AS original, coalesce(sum(unpaid), 0) AS remaining,
    coalesce(sum(unpaid) FILTER (is_overdue), 0) AS overdue, coalesce(sum(unpaid) FILTER (is_doubtful), 0) AS doubtful,
    count(rate) < count(*) AS incomplete, count(augdt) / count(*) AS closed_share,
    avg(days_to_payment) AS mean_days_to_payment
FROM rated
GROUP BY ALL
