-- uses: ledger_lines
SELECT account_id, costcenter_id, year, month,
       sum(ebit_act)::DECIMAL(28, 6) AS amount_act, sum(ebit_plan)::DECIMAL(28, 6) AS amount_plan
FROM ledger_lines
GROUP BY ALL
