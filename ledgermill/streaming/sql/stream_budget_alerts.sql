-- uses: pl_lines
SELECT area, year, month, opex_act, opex_plan,
       (opex_act - opex_plan) / abs(opex_plan) AS opex_var_pct, opex_var_pct < 0 AS overspent
FROM pl_lines
WHERE opex_plan <> 0 AND abs(opex_act - opex_plan) * 20 > abs(opex_plan)
