-- uses: movements, week_ends
SELECT matnr, werks, lgort, charg, meins, waers, stock_class, week_end,
    sum(if(own_week = week_end, quantity, 0)) AS moved_quantity,
    sum(if(own_week = week_end, amount, 0)) AS moved_amount,
    sum(quantity) AS quantity, sum(amount) AS amount
FROM movements
JOIN week_ends ON budat <= week_end
GROUP BY ALL
