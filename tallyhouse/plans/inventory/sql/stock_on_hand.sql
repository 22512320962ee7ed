-- uses: movements
SELECT matnr, werks, sum(if(budat < '2025-06-24', quantity, 0)) AS settled,
    sum(if(budat >= '2025-06-24', quantity, 0)) AS recent, sum(quantity) AS on_hand, count(*) AS movements,
    max(budat) AS last_posting
FROM movements
WHERE stock_class = 'Unrestricted' AND budat <= '2025-07-01'
GROUP BY matnr, werks
