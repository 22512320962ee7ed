-- uses: movements, month_ends, valuations
WITH months AS (
    SELECT matnr, werks, waers, factor, month_end,
        sum(if(own_month = month_end AND bwart IN ('601', '602'), -quantity, 0))::DECIMAL(15, 3) AS issued
    FROM movements
    JOIN month_ends ON budat <= month_end
    WHERE matnr IS NOT NULL
    GROUP BY ALL
), valued AS (
    SELECT m.matnr, m.werks, waers, month_end, c.stored * factor AS standard_cost, s.stored * factor AS stock_value,
        issued, round(issued * standard_cost, 6) AS cogs
    FROM months m
    ASOF LEFT JOIN (FROM valuations WHERE figure = 'stprs') c
        ON c.matnr = m.matnr AND c.werks = m.werks AND month_end >= c.month_start
    ASOF LEFT JOIN (FROM valuations WHERE figure = 'salk3') s
        ON s.matnr = m.matnr AND s.werks = m.werks AND month_end >= s.month_start
)
SELECT *, 0.5 * sum(stock_value) OVER two_before AS average_value,
    coalesce(cogs::DOUBLE / nullif(average_value::DOUBLE, 0), 0) AS turns
FROM valued
WINDOW two_before AS (PARTITION BY matnr, werks, waers ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
