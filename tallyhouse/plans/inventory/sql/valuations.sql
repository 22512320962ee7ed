-- One row per material, plant, month and figure that has a value; of repeated entries the first counts.
WITH entries AS (
    SELECT matnr, unnest(valuations) AS v, generate_subscripts(valuations, 1) AS place FROM material_master
), figures AS (
    SELECT matnr, v.werks, v.month_start, place, unnest(['stprs', 'verpr', 'salk3']) AS figure,
        unnest([v.stprs, v.verpr, v.salk3]) AS stored
    FROM entries
)
SELECT matnr, werks, month_start, figure, arg_min(stored, place)::DECIMAL(19, 2) AS stored
FROM figures
WHERE stored IS NOT NULL AND month_start IS NOT NULL
GROUP BY ALL
