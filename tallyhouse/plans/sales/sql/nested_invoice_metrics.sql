-- uses: rated_items
SELECT date_trunc('month', erdat)::DATE AS month_start, mtart, currency, count(*) AS line_count,
    coalesce(sum(round(item_value * rate, 2)) FILTER (vbtyp = 'M'), 0) AS invoiced,
    coalesce(sum(round(item_value * rate, 2)) FILTER (vbtyp = 'O'), 0) AS credited,
    count(rate) < count(*) AS incomplete, credited::DOUBLE / nullif(invoiced, 0) AS credit_share,
    coalesce(sum(round(item_tax * rate, 2)) FILTER (vbtyp = 'M'), 0)::DOUBLE / nullif(invoiced, 0) AS tax_rate
FROM (SELECT *, unnest(['EUR', 'USD']) AS currency, unnest([to_eur, to_usd]) AS rate FROM rated_items)
WHERE vbtyp IN ('M', 'O')
GROUP BY month_start, mtart, currency
