SELECT e.matnr, entry_no, entry.stlal, entry.posnr, c.matnr AS component, entry.menge AS quantity,
    c.mtart AS component_type, c.meins AS component_unit,
    [t.txt FOR t IN c.texts IF t.spras = 'E'][1] AS component_text,
    coalesce(len(c.components), 0) > 0 AS is_assembly
FROM (SELECT matnr, unnest(components) AS entry, generate_subscripts(components, 1) AS entry_no FROM material_master) e
JOIN material_master c ON c.matnr = entry.idnrk
