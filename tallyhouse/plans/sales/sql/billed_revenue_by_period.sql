-- uses: sales_items, company_days, day_rates, products
SELECT i.bukrs, fiscal_year, fiscal_period, land1 AS country, codes[1] AS family, count(*) AS item_count,
    coalesce(sum(round(if(vbtyp = 'O', -item_value, item_value) * to_eur, 2)), 0) AS billed_eur,
    count(to_eur) < count(*) AS incomplete
FROM sales_items i
LEFT JOIN company_days d ON d.bukrs = i.bukrs AND budat = erdat
LEFT JOIN day_rates ON fcurr = waerk AND rate_date IS NOT DISTINCT FROM erdat
LEFT JOIN business_partners ON partner_id = kunnr
LEFT JOIN material_master USING (matnr)
LEFT JOIN products ON node = prdha
WHERE vbtyp IN ('M', 'O')
GROUP BY ALL
