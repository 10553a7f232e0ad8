-- uses: pl_lines
SELECT area, year, month, rev_act, rev_plan, ebit_act, ebit_plan,
       (ebit_act - coalesce(ebit_plan, 0))::DECIMAL(28, 6) AS ebit_var
FROM pl_lines
