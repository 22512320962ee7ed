-- uses: booked_lines, cash_receipts
WITH receipts AS (
    SELECT bukrs, struct_pack(receipt_no, hwaer, receipt_date, cash) AS receipt FROM cash_receipts
)
SELECT belnr, l.bukrs, buzei, 'clearing' AS application_type, amount AS applied, receipt,
    struct_pack(invoice_no := belnr, kunnr) AS invoice
FROM booked_lines l
JOIN receipts r ON r.bukrs = l.bukrs AND receipt.receipt_no = augbl
WHERE koart = 'D' AND belnr <> augbl
UNION ALL
SELECT belnr, l.bukrs, buzei, 'instalment', -amount, receipt, struct_pack(invoice_no := rebzg, kunnr)
FROM booked_lines l
JOIN receipts r ON r.bukrs = l.bukrs AND receipt.receipt_no = belnr AND receipt.hwaer = l.hwaer
    AND receipt.receipt_date = budat
WHERE koart = 'D' AND blart = 'DZ' AND rebzt = 'Z'
