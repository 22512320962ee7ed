-- uses: statement_lines, members_under_nodes, day_rates
-- Both statements at their closing rates. Only profit and loss is split by centre.
WITH lines AS (
    SELECT glaccount_type = 'X' AS is_balance, bukrs, hwaer, racct, if(is_balance, NULL, prctr) AS prctr,
        if(is_balance, NULL, rcntr) AS rcntr, fiscal_year, fiscal_period, period_no, period_end, amount
    FROM statement_lines
), statement AS (
    SELECT is_balance, bukrs, hwaer, node, prctr, rcntr, p.fiscal_year, p.fiscal_period, p.period_end,
        sum(if(l.period_no = p.period_no, amount, 0))::DECIMAL(20, 6) AS amount, sum(amount) AS cumulative
    FROM lines l
    JOIN members_under_nodes ON hier_type = 'FSV' AND member = racct AND node <> root_node
    JOIN (SELECT DISTINCT is_balance, bukrs, fiscal_year, fiscal_period, period_no, period_end FROM lines) p
        USING (is_balance, bukrs)
    WHERE p.period_no >= l.period_no
    GROUP BY ALL
)
SELECT statement.*, round(amount * to_eur, 2) AS amount_eur,
    sum(coalesce(amount_eur, 0)) OVER (
        PARTITION BY is_balance, bukrs, hwaer, node, prctr, rcntr ORDER BY fiscal_year, fiscal_period
    ) AS cumulative_eur
FROM statement
LEFT JOIN day_rates ON fcurr = hwaer AND rate_date = least(period_end, DATE '2025-07-01')
