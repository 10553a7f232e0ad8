-- uses: budget_months
-- A tie is rounded away from zero unless that would give an odd number of cents.
SELECT account_id, area, month_end AS posting_date, season_profile,
       if(abs(exact) % 0.02 = 0.005, trunc(exact, 2), round(exact, 2))::DECIMAL(18, 2) AS amount
FROM (SELECT *, monthly_base::DECIMAL(28, 2) * factor AS exact FROM budget_months)
