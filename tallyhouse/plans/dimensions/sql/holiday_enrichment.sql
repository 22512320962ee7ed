-- uses: sales_items
WITH volume AS (
    SELECT land1 AS country, erdat AS order_date, count(*) AS item_count
    FROM sales_items
    LEFT JOIN business_partners ON partner_id = kunnr
    WHERE vbtyp = 'C' AND erdat IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (
        SELECT string_agg(DISTINCT ltext, '; ' ORDER BY ltext) FROM config_entries
        WHERE tabname = 'holiday' AND land1 = country AND datum = order_date
    ) AS holiday_name,
    dayname(order_date) AS day_name, quarter(order_date) AS cal_quarter, week(order_date) AS iso_week
FROM volume
