-- uses: sales_items
SELECT vbeln, posnr, erdat AS billing_date, item_value AS net_value, mwsbp * factor AS tax,
    list_sum([c.kwert * factor FOR c IN conditions IF c.koaid = 'C' AND coalesce(c.kinak, '') = '']) AS rebate,
    count(*) OVER (PARTITION BY strftime(erdat, '%Y')) AS year_items,
    count(*) OVER (PARTITION BY strftime(erdat, '%Y %m')) AS month_items,
    count(*) OVER (PARTITION BY strftime(erdat, '%Y %m %U')) AS week_items
FROM sales_items
WHERE vbtyp IN ('M', 'O')
