-- uses: valuations
-- The valuations that price a material: standard cost if it is produced, moving average if it is purchased.
SELECT v.*
FROM valuations v
JOIN material_master USING (matnr)
WHERE figure = CASE WHEN mtart IN ('FERT', 'HALB') THEN 'stprs' WHEN mtart IN ('ROH', 'HIBE') THEN 'verpr' END
