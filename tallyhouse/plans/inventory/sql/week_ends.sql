-- uses: all_days
SELECT cal_date AS week_end FROM all_days WHERE dayofweek(cal_date) = 6 AND cal_date <= '2025-07-05'
