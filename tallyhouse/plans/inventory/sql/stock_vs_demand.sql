-- uses: order_items
WITH demand AS (
    SELECT matnr, werks, coalesce(sum(menge), 0) AS ordered, sum(delivered) AS delivered
    FROM order_items
    WHERE vbtyp = 'C' AND matnr IS NOT NULL AND werks IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, ordered - delivered AS pending, list_sum([s.labst FOR s IN stocks IF s.werks = d.werks]) AS unrestricted,
    greatest(pending - coalesce(unrestricted, 0), 0) AS shortfall
FROM demand d
LEFT JOIN material_master USING (matnr)
