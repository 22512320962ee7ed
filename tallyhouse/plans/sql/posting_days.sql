-- The whole years from before the first document to after the last, and at least those of the calendar.
SELECT unnest(generate_series(
    make_date(min(year(day)) - 2, 1, 1), make_date(max(year(day)) + 2, 12, 31), INTERVAL 1 DAY
))::DATE AS cal_date
FROM (
    SELECT budat AS day FROM journal_lines
    UNION ALL SELECT budat FROM stock_movements
    UNION ALL SELECT erdat FROM sales_doc_log
    UNION ALL SELECT bedat FROM purchase_items
    UNION ALL VALUES (DATE '2005-01-01'), (DATE '2045-07-31')
)
