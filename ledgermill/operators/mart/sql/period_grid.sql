-- uses: ledger_lines, calendar_months
SELECT costcenter_id, cost_centers.area, year, month, count(signed_amount) AS ledger_rows,
       sum(ebit_act)::DECIMAL(28, 6) AS ebit_act, sum(ebit_plan)::DECIMAL(28, 6) AS ebit_plan
FROM cost_centers CROSS JOIN calendar_months
LEFT JOIN ledger_lines USING (costcenter_id, year, month)
GROUP BY ALL
