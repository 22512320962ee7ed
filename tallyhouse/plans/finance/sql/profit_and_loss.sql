-- uses: translated_statements
SELECT * EXCLUDE (is_balance, period_end) FROM translated_statements WHERE NOT is_balance
