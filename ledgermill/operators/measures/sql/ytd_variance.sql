-- uses: area_months
SELECT area, year, month,
       coalesce(rev_act_ytd - rev_plan_ytd, rev_act_ytd, -rev_plan_ytd)::DECIMAL(28, 6)
           AS rev_var_ytd,
       rev_var_ytd / nullif(abs(rev_plan_ytd), 0) AS rev_var_ytd_pct,
       (gross_act_ytd - coalesce(gross_plan_ytd, 0))::DECIMAL(28, 6) AS gross_var_ytd,
       gross_var_ytd / nullif(abs(gross_plan_ytd), 0) AS gross_var_ytd_pct,
       coalesce(opex_act_ytd - opex_plan_ytd, opex_act_ytd, -opex_plan_ytd)::DECIMAL(28, 6)
           AS opex_var_ytd,
       opex_var_ytd / nullif(abs(opex_plan_ytd), 0) AS opex_var_ytd_pct,
       coalesce(ebit_act_ytd - ebit_plan_ytd, ebit_act_ytd, -ebit_plan_ytd)::DECIMAL(28, 6)
           AS ebit_var_ytd,
       ebit_var_ytd / nullif(abs(ebit_plan_ytd), 0) AS ebit_var_ytd_pct
FROM area_months
