-- uses: booked_lines, purchase_order_history
WITH figures AS (
    SELECT bukrs, currency AS hwaer, lifnr, if(bwart IN ('101', '102'), amount, 0) AS bought,
        if(bwart IN ('122', '161'), -amount, 0) AS sent_back, 0 AS offered, 0 AS advanced, 0 AS late
    FROM purchase_order_history
    WHERE event_type = 'receipt'
    UNION ALL
    SELECT bukrs, hwaer, lifnr, 0, 0, if(shkzg = 'H', coalesce(skfbt::DECIMAL(19, 2) * factor * zbd1p * 0.01, 0), 0),
        if(umskz = 'A', amount, 0), if(augdt > due, -amount, 0)
    FROM booked_lines
    WHERE koart = 'K'
)
SELECT bukrs, hwaer, lifnr, sum(bought) AS purchases, sum(sent_back) AS returns,
    round(sum(offered), 6) AS discount_offered, sum(advanced) AS down_payments, sum(late) AS paid_late,
    round(sum(late)::DECIMAL(28, 6) * 0.015, 6) AS potential_penalty
FROM figures
GROUP BY ALL
