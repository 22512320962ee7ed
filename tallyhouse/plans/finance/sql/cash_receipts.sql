-- uses: booked_lines
SELECT bukrs, belnr AS receipt_no, hwaer, budat AS receipt_date,
    sum(if(koart = 'S' AND glaccount_type = 'X', amount, 0)) AS cash
FROM booked_lines
WHERE blart = 'DZ'
GROUP BY ALL
