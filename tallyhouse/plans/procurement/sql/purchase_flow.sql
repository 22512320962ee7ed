-- uses: purchase_totals
WITH entries AS (
    SELECT *, unnest(if(len(assignments) > 0, range(1, len(assignments) + 1), [0])) AS entry_no FROM purchase_totals
)
SELECT ebeln, ebelp, entry_no, assignments[entry_no].kostl AS kostl,
    if(entry_no = 0, 1, assignments[entry_no].menge::DOUBLE / nullif(menge, 0)) AS share,
    share * menge * netpr * factor AS order_value, share * coalesce(signed_receipts, 0) AS received,
    share * coalesce(invoiced_quantity, 0) AS invoiced, share * coalesce(spend, 0) AS invoiced_value,
    share * (menge - coalesce(signed_receipts, 0)) AS open_quantity, last_receipt
FROM entries
