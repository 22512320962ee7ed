-- uses: fiscal_calendar, sales_items, accounting_documents, order_to_cash, stock_monthly_snapshots
SELECT 'fiscal_calendar' AS model, count(*) AS row_count,
    coalesce(sum(fiscal_period), 0)::DECIMAL(28, 6) AS control_total
FROM fiscal_calendar
UNION ALL
SELECT 'sales_items', count(*), coalesce(sum(menge), 0)::DECIMAL(28, 6) FROM sales_items
UNION ALL
SELECT 'accounting_documents', count(*), coalesce(sum(abs(amount)), 0)::DECIMAL(28, 6) FROM accounting_documents
UNION ALL
SELECT 'order_to_cash', count(*), coalesce(sum(ordered), 0)::DECIMAL(28, 6) FROM order_to_cash
UNION ALL
SELECT 'stock_monthly_snapshots', count(*), coalesce(sum(quantity), 0)::DECIMAL(28, 6) FROM stock_monthly_snapshots
