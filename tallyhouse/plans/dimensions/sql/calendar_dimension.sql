-- uses: all_days
SELECT cal_date, year(cal_date) AS cal_year, if(month(cal_date) <= 6, 1, 2) AS half, quarter(cal_date) AS cal_quarter,
    month(cal_date) AS cal_month, strftime(cal_date, '%U')::INT AS cal_week,
    cal_date - dayofweek(cal_date)::INT AS week_start, last_day(cal_date) AS month_end,
    dayname(cal_date) AS day_name, monthname(cal_date) AS month_name, dayofweek(cal_date) + 1 AS day_of_week,
    row_number() OVER (PARTITION BY cal_year, cal_quarter ORDER BY cal_date) AS day_of_quarter,
    row_number() OVER (PARTITION BY cal_year, half ORDER BY cal_date) AS day_of_half,
    dayofyear(cal_date) AS day_of_year, isodow(cal_date) >= 6 AS is_weekend,
    dayofyear(make_date(cal_year, 12, 31)) = 366 AS is_leap_year,
    quarter(cal_date + 1) <> cal_quarter AS is_quarter_end,
    (SELECT count(*) FROM journal_lines WHERE budat = cal_date) AS postings
FROM all_days
