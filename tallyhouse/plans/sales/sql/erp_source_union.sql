-- uses: sales_items
SELECT 'new' AS source_system, vbeln AS doc_no, posnr AS item_no, kunnr AS customer_no, erdat AS order_date,
    menge::DOUBLE AS quantity, item_value::DOUBLE AS net_value, waerk AS currency, NULL AS priority
FROM sales_items
WHERE vbtyp = 'C'
UNION ALL
SELECT 'old', l_orderkey::VARCHAR, l_linenumber::VARCHAR, o_custkey::VARCHAR, o_orderdate::DATE, l_quantity,
    l_extendedprice, NULL, o_orderpriority
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
