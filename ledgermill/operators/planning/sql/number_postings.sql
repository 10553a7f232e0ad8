-- uses: calendar_months
WITH cells AS (
    SELECT month_end, year, month, month_name, account_id, account_name, costcenter_id, scenario_id,
           sum(amount)::DECIMAL(18, 2) AS amount
    FROM journal
    JOIN accounts USING (account_id) JOIN cost_centers USING (costcenter_id)
    JOIN calendar_months ON month_end = last_day(posting_date)
    WHERE amount IS NOT NULL AND scenario_id IN ('Ist', 'Plan')
    GROUP BY ALL
)
SELECT month_end AS posting_date,
       printf('BLG-%d-%05d', year, row_number() OVER (
           PARTITION BY year ORDER BY month, account_id, costcenter_id, scenario_id DESC
       )) AS voucher,
       account_id, costcenter_id, amount, if(account_id LIKE '4%', 'H', 'S') AS side,
       concat_ws(' ', account_name, replace(month_name, 'März', 'Maerz'), year) AS posting_text,
       scenario_id, year AS fiscal_year, month AS fiscal_period
FROM cells
