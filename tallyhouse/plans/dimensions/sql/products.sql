-- uses: extract_products
FROM extract_products WHERE extract_date = '2025-07-01'
