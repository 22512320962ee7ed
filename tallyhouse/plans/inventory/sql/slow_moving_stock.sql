-- uses: movements
WITH stock AS (
    SELECT matnr, werks, waers,
        CASE WHEN mtart = 'FERT' THEN 50 WHEN mtart IN ('HALB', 'ROH', 'HIBE') THEN 60 ELSE 0 END AS threshold,
        sum(if(stock_class = 'Unrestricted', quantity, 0)) AS on_hand,
        sum(if(stock_class = 'Unrestricted', amount, 0)) AS on_hand_value,
        sum(if(
            budat >= '2024-07-01' AND (
                mtart IN ('FERT', 'HALB') AND bwart IN ('601', '602')
                OR mtart IN ('ROH', 'HIBE') AND bwart IN ('261', '262')
            ), -quantity, 0
        )) AS consumed
    FROM movements
    JOIN material_master USING (matnr)
    WHERE budat < '2025-07-01'
    GROUP BY ALL
)
SELECT * EXCLUDE (threshold), coalesce((100 * consumed)::DOUBLE / nullif(on_hand::DOUBLE, 0), 0) AS usage_percent,
    coalesce(on_hand::DOUBLE / nullif(consumed::DOUBLE / 366, 0), 0) AS days_of_supply,
    round(usage_percent, 10) < threshold AS is_slow, if(is_slow, on_hand_value, 0) AS slow_value
FROM stock
