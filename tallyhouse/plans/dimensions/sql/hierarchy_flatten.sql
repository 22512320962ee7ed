-- uses: tree_nodes
SELECT n.hier_type, n.node, spras, n.path[1] AS root_node, n.parent, n.depth,
    NOT EXISTS (FROM tree_nodes c WHERE c.hier_type = n.hier_type AND c.parent = n.node) AS is_leaf,
    [t.txt FOR t IN n.texts IF t.spras = languages.spras][1] AS node_text,
    [t.txt FOR t IN p.texts IF t.spras = languages.spras][1] AS parent_text
FROM tree_nodes n
LEFT JOIN tree_nodes p ON p.hier_type = n.hier_type AND p.node = n.parent
CROSS JOIN (VALUES ('E'), ('D')) languages(spras)
