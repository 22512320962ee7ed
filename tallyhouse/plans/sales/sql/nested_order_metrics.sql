-- uses: rated_items
SELECT date_trunc('month', erdat)::DATE AS month_start, vkorg, currency,
    count(DISTINCT (erdat, kunnr, vbeln)) AS order_count, count(*) AS item_count,
    coalesce(sum(round(item_value * rate, 2)), 0) AS amount, count(rate) < count(*) AS incomplete,
    count(DISTINCT (erdat, kunnr, vbeln)) FILTER (lifsk <> '') / order_count AS blocked_share,
    amount::DOUBLE / order_count AS mean_order_value
FROM (SELECT *, unnest(['EUR', 'USD']) AS currency, unnest([to_eur, to_usd]) AS rate FROM rated_items WHERE vbtyp = 'C')
GROUP BY month_start, vkorg, currency
