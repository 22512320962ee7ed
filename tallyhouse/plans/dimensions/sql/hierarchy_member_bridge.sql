-- uses: members_under_nodes
FROM members_under_nodes WHERE node <> root_node AND node <> member
UNION
SELECT hier_type, root_node, member, member, 0 FROM members_under_nodes
