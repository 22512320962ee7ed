-- uses: decimal_factors
-- Each goods movement once, signed and classified.
SELECT m.*, coalesce(d.factor, 1.0) AS factor, if(shkzg = 'H', -menge, menge) AS quantity,
    if(shkzg = 'H', -dmbtr, dmbtr) * coalesce(d.factor, 1.0) AS amount,
    budat + (6 - dayofweek(budat))::INT AS own_week, last_day(budat) AS own_month,
    CASE
        WHEN insmk IN ('3', 'S') THEN 'Blocked'
        WHEN insmk IN ('X', '2') THEN 'QualityInspection'
        WHEN insmk NOT IN ('', 'F') THEN 'Unrestricted'
        WHEN bwart || shkzg IN ('321S', '324S', '342S', '343S', '322H', '323H', '341H', '344H') THEN 'Unrestricted'
        WHEN bwart || shkzg IN ('322S', '323S', '349S', '321H', '324H', '350H') THEN 'QualityInspection'
        WHEN bwart || shkzg IN ('344S', '350S', '343H', '349H') THEN 'Blocked'
        WHEN bwart || shkzg = '651S' THEN 'BlockedReturns'
        WHEN bwart || shkzg IN ('351S', '352H') THEN 'InTransit'
        WHEN bwart || shkzg IN ('341S', '342H') THEN 'Restricted'
        WHEN sobkz = 'K' THEN 'VendorManaged'
        ELSE 'Unrestricted'
    END AS stock_class
FROM (SELECT DISTINCT * FROM stock_movements) m
LEFT JOIN decimal_factors d ON listed_currency = waers
