-- uses: ledger_lines
WITH sums AS (
    SELECT account_name, year, month,
           sum(ebit_act)::DECIMAL(28, 6) AS amount_act, sum(ebit_plan)::DECIMAL(28, 6) AS amount_plan
    FROM ledger_lines GROUP BY ALL
), earlier AS (
    SELECT account_name, year + 1 AS year, month, amount_act AS amount_py FROM sums
), signs AS (
    SELECT account_name, bool_and(sign = -1) AS cost_only FROM dim_account GROUP BY ALL
)
SELECT account_name, year, month, cost_only, amount_act, amount_plan, amount_py,
       (if(cost_only, -1, 1) * (amount_act - coalesce(amount_plan, 0)))::DECIMAL(28, 6) AS var_nat,
       (if(cost_only, -1, 1) * (amount_act - coalesce(amount_py, 0)))::DECIMAL(28, 6) AS var_py_nat,
       var_nat / nullif(abs(amount_plan), 0) AS var_nat_pct,
       var_py_nat / nullif(abs(amount_py), 0) AS var_py_nat_pct
FROM sums JOIN signs USING (account_name) LEFT JOIN earlier USING (account_name, year, month)
