-- The result is one fraction of whole numbers, so that its rounding is exact.
WITH units AS (
    SELECT msehi, dimid,
        zaehl * power(10, greatest(coalesce(exp10, 0), 0))::HUGEINT AS up,
        nennr * power(10, greatest(-coalesce(exp10, 0), 0))::HUGEINT AS down,
        (coalesce(addko, 0) * 1000000)::HUGEINT AS shift
    FROM config_entries
    WHERE tabname = 't006' AND dimid IS NOT NULL AND zaehl <> 0 AND nennr <> 0
), figures AS (
    SELECT matnr, 'weight' AS measure, gewei AS from_unit, 'KG' AS to_unit, ntgew AS figure FROM material_master
    UNION ALL
    SELECT matnr, 'temperature', tempu, 'GC', tempb FROM material_master
), fractions AS (
    SELECT matnr, measure, from_unit, to_unit,
        CASE WHEN a.dimid = b.dimid THEN 'ok' WHEN a.dimid <> b.dimid THEN 'dimension_mismatch'
            ELSE 'unknown_unit' END AS outcome,
        ((figure * 1000)::HUGEINT * 1000 * a.up + (a.shift - b.shift) * a.down) * b.down AS millionths,
        a.down * b.up AS divisor
    FROM figures
    LEFT JOIN units a ON a.msehi = from_unit
    LEFT JOIN units b ON b.msehi = to_unit
    WHERE figure IS NOT NULL
)
SELECT matnr, measure, from_unit, to_unit, outcome,
    if(outcome = 'ok', sign(millionths * divisor) * ((2 * abs(millionths) + abs(divisor)) // (2 * abs(divisor))), NULL)
        ::DECIMAL(28, 0) * 0.000001 AS converted
FROM fractions
