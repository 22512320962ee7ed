-- uses: booked_lines, purchase_totals
WITH assigned AS (
    SELECT DISTINCT ON (ebeln, ebelp, a.zekkn) ebeln, ebelp, a.zekkn, a.kostl, a.menge,
        a.menge::DECIMAL(19, 3) * netpr * factor AS amount
    FROM (SELECT *, unnest(assignments) AS a, generate_subscripts(assignments, 1) AS place FROM purchase_totals)
    WHERE a.zekkn IS NOT NULL
    ORDER BY place
)
SELECT belnr, bukrs, buzei, ebeln, ebelp, zekkn,
    CASE WHEN belnr IS NULL THEN 'assignment' WHEN a.zekkn IS NULL THEN 'invoice' ELSE 'both' END AS origin,
    coalesce(rcntr, kostl) AS cost_center, coalesce(if(shkzg = 'H', -l.menge, l.menge), a.menge) AS quantity,
    round(coalesce(l.amount, a.amount), 6) AS amount
FROM (FROM booked_lines WHERE blart IN ('RE', 'KG') AND ebeln IS NOT NULL) l
FULL JOIN assigned a USING (ebeln, ebelp, zekkn)
