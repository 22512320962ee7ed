-- uses: translated_statements, tree_nodes
SELECT bukrs, hwaer, node, spras, fiscal_year, fiscal_period,
    [t.txt FOR t IN texts IF t.spras = languages.spras][1] AS node_text, amount, cumulative, amount_eur, cumulative_eur
FROM translated_statements
JOIN tree_nodes USING (node)
CROSS JOIN (VALUES ('E'), ('D')) languages(spras)
WHERE is_balance AND hier_type = 'FSV'
