-- uses: vendor_performance, purchase_totals, material_prices
SELECT p.lifnr, bukrs, waers, count(*) AS item_count, count(*) FILTER (on_time) AS on_time_count,
    count(*) FILTER (NOT on_time) AS late_count, count(*) FILTER (in_full) AS in_full_count,
    count(*) FILTER (invoice_accurate) AS accurate_count, count(*) FILTER (past_due) AS past_due_count,
    count(*) FILTER (rejected > 0) AS rejected_count,
    round(avg(10 * cycle_days))::DECIMAL(9, 0) * 0.1 AS lead_days, coalesce(sum(spend), 0) AS spend,
    round(coalesce(sum(abs(stored - netpr) * factor * menge), 0), 6) AS price_variance
FROM vendor_performance
JOIN purchase_totals p USING (ebeln, ebelp)
ASOF LEFT JOIN material_prices m ON m.matnr = p.matnr AND m.werks = p.werks AND bedat >= month_start
GROUP BY ALL
