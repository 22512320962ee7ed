-- uses: movements, booked_lines, decimal_factors
-- Purchase items with the totals of their receipts and invoice lines.
SELECT p.*, coalesce(d.factor, 1.0) AS factor, r.* EXCLUDE (ebeln, ebelp), i.* EXCLUDE (ebeln, ebelp)
FROM purchase_items p
LEFT JOIN decimal_factors d ON listed_currency = waers
LEFT JOIN (
    SELECT ebeln, ebelp, sum(quantity) AS signed_receipts, sum(if(bwart = '101', menge, -menge)) AS net_receipts,
        sum(menge) FILTER (bwart IN ('122', '161')) AS sent_back, max(budat) FILTER (bwart = '101') AS received_on,
        first(mblnr ORDER BY budat DESC, mblnr DESC) AS last_receipt
    FROM movements WHERE bwart IN ('101', '102', '122', '161') GROUP BY ALL
) r USING (ebeln, ebelp)
LEFT JOIN (
    SELECT ebeln, ebelp, coalesce(sum(if(shkzg = 'H', -menge, menge)), 0) AS invoiced_quantity, sum(amount) AS spend
    FROM booked_lines WHERE blart IN ('RE', 'KG') GROUP BY ALL
) i USING (ebeln, ebelp)
