-- uses: ledger_lines
WITH sums AS (
    SELECT costcenter_id, year, month, sum(COLUMNS('.*_(act|plan)$'))::DECIMAL(28, 6) AS "\0"
    FROM ledger_lines GROUP BY costcenter_id, year, month
)
SELECT costcenter_id, year, month,
       ebit_act, ebit_plan, (ebit_act - coalesce(ebit_plan, 0))::DECIMAL(28, 6) AS ebit_var,
       ebit_var / nullif(abs(ebit_plan), 0) AS ebit_var_pct,
       opex_act, opex_plan, (opex_act - coalesce(opex_plan, 0))::DECIMAL(28, 6) AS opex_var,
       opex_var / nullif(abs(opex_plan), 0) AS opex_var_pct,
       coalesce(ebit_var >= 0, true) AS on_plan
FROM sums
