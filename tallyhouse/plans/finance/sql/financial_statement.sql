-- uses: statement_lines, members_under_nodes, tree_nodes
SELECT l.bukrs, hwaer, node, p.fiscal_year, p.fiscal_period, parent, depth,
    sum(if(l.period_no = p.period_no, amount, 0)) AS amount, sum(amount) AS cumulative
FROM statement_lines l
JOIN members_under_nodes ON hier_type = 'FSV' AND member = racct AND node <> root_node
JOIN tree_nodes USING (hier_type, node)
JOIN (SELECT DISTINCT bukrs, fiscal_year, fiscal_period, period_no FROM statement_lines) p
    ON p.bukrs = l.bukrs AND p.period_no >= l.period_no
GROUP BY ALL
