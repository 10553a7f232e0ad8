-- uses: scenario_totals
WITH booked AS (
    SELECT * FROM scenario_totals WHERE amount_act IS NOT NULL
), earlier AS (
    SELECT account_id, costcenter_id, year + 1 AS year, month, amount_act AS amount_py FROM booked
)
SELECT account_id, costcenter_id, year, month, amount_act, amount_py,
       (amount_act - coalesce(amount_py, 0))::DECIMAL(28, 6) AS var_py,
       var_py / nullif(abs(amount_py), 0) AS var_py_pct
FROM booked FULL JOIN earlier USING (account_id, costcenter_id, year, month)
WHERE year <= 2024
