-- uses: statement_lines, members_under_nodes
SELECT bukrs, hwaer, prctr, fiscal_year, fiscal_period,
    -sum(amount) FILTER (node = 'REVENUE') AS revenue, sum(amount) FILTER (node = 'COGS') AS cogs,
    sum(amount) FILTER (node = 'EXPENSES') AS expenses, -sum(amount) FILTER (node = 'OTHER_INCOME') AS other_income,
    revenue - cogs AS gross_profit, gross_profit - expenses + other_income AS net_profit
FROM statement_lines
JOIN members_under_nodes ON hier_type = 'FSV' AND member = racct
WHERE glaccount_type IN ('P', 'N') AND prctr IS NOT NULL
GROUP BY bukrs, hwaer, prctr, fiscal_year, fiscal_period
HAVING revenue IS NOT NULL AND cogs IS NOT NULL
