-- uses: area_months
SELECT area, year, month,
       ebit_act_ytd / nullif(abs(rev_act_ytd), 0) AS ebit_margin_act_ytd,
       ebit_plan_ytd / nullif(abs(rev_plan_ytd), 0) AS ebit_margin_plan_ytd,
       gross_act_ytd / nullif(abs(rev_act_ytd), 0) AS gross_margin_act_ytd,
       gross_plan_ytd / nullif(abs(rev_plan_ytd), 0) AS gross_margin_plan_ytd,
       abs(opex_act_ytd) / nullif(abs(rev_act_ytd), 0) AS opex_ratio_act_ytd,
       abs(opex_plan_ytd) / nullif(abs(rev_plan_ytd), 0) AS opex_ratio_plan_ytd,
       abs(staff_act_ytd) / nullif(abs(rev_act_ytd), 0) AS staff_ratio_act_ytd,
       abs(staff_plan_ytd) / nullif(abs(rev_plan_ytd), 0) AS staff_ratio_plan_ytd,
       abs(nonstaff_act_ytd) / nullif(abs(rev_act_ytd), 0) AS nonstaff_ratio_act_ytd
FROM area_months
