-- uses: area_months
SELECT area, year, month, rev_act, rev_plan, cogs_act, cogs_plan, gross_act, gross_plan,
       opex_act, opex_plan, ebit_act, ebit_plan
FROM area_months
WHERE coalesce(ebit_act, ebit_plan) IS NOT NULL
