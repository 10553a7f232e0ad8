-- uses: area_months
SELECT area, year, month,
       gross_act_ytd / nullif(abs(rev_act_ytd), 0) AS gross_margin_act,
       gross_plan_ytd / nullif(abs(rev_plan_ytd), 0) AS gross_margin_plan,
       abs(opex_act_ytd) / nullif(gross_margin_act, 0) AS break_even_act,
       abs(opex_plan_ytd) / nullif(gross_margin_plan, 0) AS break_even_plan,
       (rev_act_ytd - coalesce(break_even_act, 0)) / nullif(rev_act_ytd, 0) AS safety_act,
       (rev_plan_ytd - coalesce(break_even_plan, 0)) / nullif(rev_plan_ytd, 0) AS safety_plan
FROM area_months
