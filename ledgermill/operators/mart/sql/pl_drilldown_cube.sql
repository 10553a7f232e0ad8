-- uses: ledger_lines
SELECT year, quarter, month, pl_line, account_category, area, costcenter_id,
       sum(ebit_act)::DECIMAL(28, 6) AS amount_act, sum(ebit_plan)::DECIMAL(28, 6) AS amount_plan,
       (amount_act - coalesce(amount_plan, 0))::DECIMAL(28, 6) AS var_plan,
       var_plan / nullif(abs(amount_plan), 0) AS var_plan_pct
FROM ledger_lines
GROUP BY year, ROLLUP (quarter, month), ROLLUP (pl_line, account_category),
         ROLLUP (area, costcenter_id)
