-- uses: matcher_entries, products
SELECT file_name, line_no, entry_no, campaign_ref, category_id,
    CASE
        WHEN NOT EXISTS (FROM ad_api_records WHERE report = 'ad' AND platform || '::' || campaign_id = campaign_ref)
            THEN '[MISSING]'
        WHEN category_id = '' THEN reason
        WHEN NOT EXISTS (FROM products WHERE node = category_id AND stufe <= 9) THEN '[WRONG_PROD]'
        ELSE ''
    END AS problem,
    is_current
FROM matcher_entries
