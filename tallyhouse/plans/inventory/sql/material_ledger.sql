-- uses: valuations, decimal_factors
WITH firsts AS (
    SELECT matnr, v.werks, date_trunc('month', min(v.month_start)) AS first_month
    FROM (SELECT matnr, unnest(m.valuations) AS v FROM material_master m)
    WHERE v.werks IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT matnr, werks, waers, coalesce(factor, 1.0) AS factor,
        unnest(generate_series(first_month, DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM firsts
    LEFT JOIN (SELECT DISTINCT werks, waers FROM stock_movements) USING (werks)
    LEFT JOIN decimal_factors ON listed_currency = waers
)
SELECT m.matnr, m.werks, waers, m.month_start,
    arg_max(stored * factor, v.month_start) FILTER (figure = 'stprs') AS standard_cost,
    arg_max(stored * factor, v.month_start) FILTER (figure = 'verpr') AS moving_average,
    arg_max(stored * factor, v.month_start) FILTER (figure = 'salk3') AS stock_value
FROM months m
LEFT JOIN valuations v ON v.matnr = m.matnr AND v.werks = m.werks AND v.month_start <= last_day(m.month_start)
GROUP BY ALL
