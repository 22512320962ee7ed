-- uses: winning_changes
SELECT 'sales_doc_log' AS table_name, count(*) AS row_count, max(recordstamp) AS last_change FROM winning_changes
