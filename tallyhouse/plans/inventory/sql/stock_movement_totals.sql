-- uses: movements
SELECT matnr, werks, lgort, charg, waers, stock_class, own_month AS period_end, sum(quantity) AS moved_quantity,
    sum(amount) AS moved_amount, sum(if(bwart IN ('601', '602'), -quantity, 0)) AS issued,
    sum(if(bwart IN ('261', '262'), -quantity, 0)) AS issued_to_production
FROM movements
GROUP BY ALL
