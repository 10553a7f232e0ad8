-- uses: company_months
SELECT year, month, ebit_act, ebit_plan,
       (ebit_act - coalesce(ebit_plan, 0))::DECIMAL(28, 6) AS ebit_var,
       ebit_var / nullif(abs(ebit_plan), 0) AS ebit_var_pct, ebit_act_ytd, ebit_plan_ytd,
       coalesce(ebit_act_ytd - ebit_plan_ytd, ebit_act_ytd, -ebit_plan_ytd)::DECIMAL(28, 6)
           AS ebit_var_ytd
FROM company_months
