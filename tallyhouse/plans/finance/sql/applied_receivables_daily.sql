-- uses: cash_receipts, applied_receivables, day_rates
WITH cashed AS (
    SELECT bukrs, hwaer, receipt_date, count(*) AS receipts, sum(cash) AS received FROM cash_receipts GROUP BY ALL
), used AS (
    SELECT bukrs, receipt.hwaer, receipt.receipt_date, count(*) AS uses, sum(applied) AS total
    FROM applied_receivables
    GROUP BY ALL
)
SELECT bukrs, hwaer, receipt_date, receipts, coalesce(uses, 0) AS applications, received, coalesce(total, 0) AS applied,
    received::DOUBLE * to_usd AS received_usd, applied::DOUBLE * to_usd AS applied_usd
FROM cashed
LEFT JOIN used USING (bukrs, hwaer, receipt_date)
LEFT JOIN day_rates ON fcurr = hwaer AND rate_date = receipt_date
