-- uses: purchase_totals, company_days, day_rates
SELECT ebeln, ebelp, p.bukrs, bedat, fiscal_year, fiscal_period, lifnr, name1 AS vendor_name, matnr,
    coalesce(retpo, '') <> '' AS is_return, menge, waers,
    netpr * factor AS net_price, (menge::DECIMAL(19, 3) * net_price)::DECIMAL(20, 6) AS net_value,
    (net_value * to_eur)::DOUBLE AS value_eur
FROM purchase_totals p
LEFT JOIN company_days d ON d.bukrs = p.bukrs AND budat = bedat
LEFT JOIN day_rates ON fcurr = waers AND rate_date = bedat
LEFT JOIN business_partners ON partner_id = lifnr
