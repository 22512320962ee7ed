-- uses: products
SELECT matnr, spras, mtart AS material_type, meins AS base_unit,
    [t.txt FOR t IN m.texts IF t.spras = languages.spras][1] AS material_text,
    coalesce(list_sort(list_distinct([t.txt FOR t IN m.texts])), []) AS all_texts,
    coalesce((
        SELECT list({'node': a.node, 'txt': [t.txt FOR t IN a.texts IF t.spras = languages.spras][1]} ORDER BY a.stufe)
        FROM products p
        JOIN products a ON a.node IN p.codes
        WHERE p.node = prdha
    ), []) AS categories
FROM material_master m, (VALUES ('E'), ('D')) languages(spras)
