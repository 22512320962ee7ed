-- uses: extract_products
-- A version is an unbroken run of extracts in which a product is the same.
WITH extracts AS (
    SELECT extract_date, row_number() OVER by_date AS extract_no, lead(extract_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT extract_date FROM hierarchy_nodes WHERE hier_type = 'PRODUCT')
    WINDOW by_date AS (ORDER BY extract_date)
), runs AS (
    SELECT *, extract_no - row_number() OVER (
        PARTITION BY node, product_name, stufe, parent, full_path ORDER BY extract_date
    ) AS run
    FROM extract_products
    JOIN extracts USING (extract_date)
)
SELECT node, min(extract_date) AS valid_from, arg_max_null(next_date, extract_date) AS valid_to,
    product_name, stufe, parent, full_path
FROM runs
GROUP BY node, product_name, stufe, parent, full_path, run
