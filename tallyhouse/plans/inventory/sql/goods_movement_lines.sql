-- uses: movements
SELECT mblnr, zeile, budat, bukrs, werks, lgort, matnr, charg, bwart, shkzg, meins, waers, ebeln, ebelp, stock_class,
    quantity, amount, year(budat) AS cal_year, quarter(budat) AS cal_quarter, month(budat) AS cal_month,
    strftime(budat, '%U')::INT AS cal_week, own_week AS week_end
FROM movements
