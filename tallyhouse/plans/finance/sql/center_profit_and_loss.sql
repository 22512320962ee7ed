-- uses: statement_lines, members_under_nodes
SELECT hier_type, node, bukrs, hwaer, fiscal_year, fiscal_period, sum(amount) AS amount, count(*) AS line_count,
    count(DISTINCT member) AS center_count
FROM (SELECT *, unnest(['COST', 'PROFIT']) AS hier_type, unnest([rcntr, prctr]) AS member FROM statement_lines)
JOIN members_under_nodes USING (hier_type, member)
WHERE glaccount_type IN ('P', 'N')
GROUP BY ALL
