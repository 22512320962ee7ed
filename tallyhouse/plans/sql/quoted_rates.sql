-- uses: dated_entries, all_days
-- Each pair's rate on each day, rounded half up in whole-number arithmetic.
WITH fractions AS (
    SELECT pairs.*, cal_date, q.starts AS quote_date,
        (if(q.ukurs > 0, q.ukurs, 1) * 100000)::HUGEINT * coalesce(f.tfact, 1) AS numerator,
        (if(q.ukurs < 0, -q.ukurs, 1) * 100000)::HUGEINT * nullif(coalesce(f.ffact, 1), 0) AS denominator
    FROM (SELECT DISTINCT kurst, fcurr, tcurr FROM dated_entries WHERE fcurr <> tcurr) pairs
    CROSS JOIN all_days
    ASOF JOIN (FROM dated_entries WHERE tabname = 'tcurr') q
        ON q.kurst = pairs.kurst AND q.fcurr = pairs.fcurr AND q.tcurr = pairs.tcurr AND cal_date >= q.starts
    ASOF JOIN (FROM dated_entries WHERE tabname = 'tcurf') f
        ON f.kurst = pairs.kurst AND f.fcurr = pairs.fcurr AND f.tcurr = pairs.tcurr AND cal_date >= f.starts
)
SELECT kurst, fcurr, tcurr, cal_date AS rate_date,
    (((2000000000 * numerator + denominator) // (2 * denominator))::DECIMAL(19, 0) * 0.000000001)::DECIMAL(18, 9)
        AS rate,
    quote_date
FROM fractions
