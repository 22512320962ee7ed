-- uses: booked_lines
WITH payments AS (
    SELECT bukrs, belnr, -sum(amount) AS received
    FROM booked_lines
    WHERE blart IN ('KZ', 'ZP') AND ktosl = 'SKE'
    GROUP BY ALL
), invoices AS (
    SELECT bukrs, augbl AS belnr, lifnr, skfbt::DOUBLE * factor * zbd1p / 100 AS target
    FROM booked_lines
    WHERE koart = 'K' AND shkzg = 'H' AND augdt < zfbdt + zbd1t AND target <> 0
)
SELECT bukrs, belnr, min(lifnr) AS lifnr, count(*) AS invoice_count, received, sum(target) AS target_total,
    avg(target) AS target_mean, received / nullif(target_total, 0) AS utilization
FROM payments
JOIN invoices USING (bukrs, belnr)
WHERE received <> 0
GROUP BY bukrs, belnr, received
