-- uses: movements, month_ends
SELECT matnr, werks, lgort, charg, waers, stock_class, month_end, sum(quantity) AS quantity, sum(amount) AS amount,
    sum(if(stock_class = 'Unrestricted', quantity, 0)) AS on_hand,
    sum(if(own_month = month_end AND bwart IN ('601', '602'), -quantity, 0)) AS issued,
    sum(if(
        own_month = month_end AND (
            mtart IN ('FERT', 'HALB') AND bwart IN ('601', '602') OR mtart IN ('ROH', 'HIBE') AND bwart
                IN ('261', '262')
        ), -quantity, 0
    )) AS consumed
FROM movements
LEFT JOIN material_master USING (matnr)
JOIN month_ends ON budat <= month_end
WHERE stock_class <> 'BlockedReturns'
GROUP BY ALL
