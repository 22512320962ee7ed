-- uses: movements, week_ends, material_prices, company_days, day_rates
WITH expiries AS (
    SELECT matnr, b.charg, arg_min_null(b.hsdat + mhdhb, place) AS expires
    FROM (SELECT matnr, mhdhb, unnest(batches) AS b, generate_subscripts(batches, 1) AS place FROM material_master)
    GROUP BY ALL
), materials AS (
    SELECT bukrs, werks, waers, stock_class, matnr, factor, week_end, least(week_end, DATE '2025-07-01') AS valued_on,
        sum(quantity)::DECIMAL(15, 3) AS quantity, sum(amount) AS book,
        sum(if(expires < '2025-07-01', amount, 0)) AS obsolete
    FROM movements
    LEFT JOIN expiries USING (matnr, charg)
    JOIN week_ends ON budat <= week_end
    WHERE stock_class <> 'BlockedReturns'
    GROUP BY ALL
), plants AS (
    SELECT bukrs, m.werks, waers, stock_class, week_end, valued_on, sum(book) AS book_value,
        sum(obsolete) AS obsolete_value, round(coalesce(sum(quantity * (stored * factor)), 0), 6) AS stock_value
    FROM materials m
    ASOF LEFT JOIN material_prices p ON p.matnr = m.matnr AND p.werks = m.werks AND valued_on >= month_start
    GROUP BY ALL
)
SELECT p.bukrs, werks, waers, stock_class, week_end, fiscal_year, fiscal_period, book_value, obsolete_value,
    stock_value, book_value::DOUBLE * to_eur AS book_eur, obsolete_value::DOUBLE * to_eur AS obsolete_eur,
    stock_value::DOUBLE * to_eur AS stock_eur
FROM plants p
LEFT JOIN company_days d ON d.bukrs = p.bukrs AND budat = week_end
LEFT JOIN day_rates ON fcurr = waers AND rate_date = valued_on
