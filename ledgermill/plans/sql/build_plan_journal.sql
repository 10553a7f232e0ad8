-- uses: allocate_to_cost_centers
SELECT posting_date,
       printf('BLG-%d-%05d', year, row_number() OVER (
           PARTITION BY year ORDER BY posting_date, account_id, costcenter_id, area
       )) AS voucher,
       account_id, costcenter_id, amount, if(account_id LIKE '4%', 'H', 'S') AS side,
       concat_ws(' ', text_stem, replace(month_name, 'März', 'Maerz'), year) AS posting_text,
       'Plan' AS scenario_id, year AS fiscal_year, month AS fiscal_period
FROM allocate_to_cost_centers
JOIN plan_drivers USING (account_id, area) JOIN calendar_months ON month_end = posting_date
