-- uses: movements, week_ends, material_prices
WITH weeks AS (
    SELECT matnr, werks, charg, waers, factor, week_end, sum(quantity)::DECIMAL(15, 3) AS quantity
    FROM movements
    JOIN week_ends ON budat <= week_end
    WHERE stock_class <> 'BlockedReturns'
    GROUP BY ALL
), expiries AS (
    SELECT matnr, b.charg, arg_min_null(b.hsdat + mhdhb, place) AS expires
    FROM (SELECT matnr, mhdhb, unnest(batches) AS b, generate_subscripts(batches, 1) AS place FROM material_master)
    GROUP BY ALL
)
SELECT w.matnr, w.werks, w.charg, waers, week_end, quantity, stored * factor AS unit_price,
    round(coalesce(quantity * unit_price, 0), 6) AS stock_value,
    if(expires < '2025-07-01', quantity, 0) AS obsolete_quantity
FROM weeks w
ASOF LEFT JOIN material_prices p
    ON p.matnr = w.matnr AND p.werks = w.werks AND least(week_end, DATE '2025-07-01') >= month_start
LEFT JOIN expiries e ON e.matnr = w.matnr AND e.charg = w.charg
