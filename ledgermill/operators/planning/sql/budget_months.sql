-- uses: calendar_months
-- Each budget driver in each month that has a factor, with the unrounded factor.
SELECT plan_drivers.*, year, month, month_name, month_end, season_profile,
       [1.00, 1.07, 1.15][year - 2021] * factor AS factor
FROM plan_drivers
JOIN plan_seasons ON season_profile = CASE WHEN account_id IN ('6200', '6700') THEN 'flat'
                                           WHEN left(account_id, 1) IN ('4', '5') THEN 'revenue'
                                           ELSE 'cost' END
JOIN calendar_months ON month = month_no
