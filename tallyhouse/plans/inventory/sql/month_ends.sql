-- uses: all_days
SELECT cal_date AS month_end FROM all_days WHERE cal_date = last_day(cal_date) AND cal_date <= '2025-07-31'
