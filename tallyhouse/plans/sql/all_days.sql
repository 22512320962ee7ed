-- The days that calendars cover under the default settings.
SELECT unnest(generate_series(DATE '2005-01-01', DATE '2045-07-31', INTERVAL 1 DAY))::DATE AS cal_date
