-- uses: ledger_lines
WITH sums AS (
    SELECT costcenter_id, year, quarter, sum(COLUMNS('.*_(act|plan)$'))::DECIMAL(28, 6) AS "\0"
    FROM ledger_lines GROUP BY costcenter_id, year, quarter
)
SELECT costcenter_id, year, quarter, rev_act, rev_plan, ebit_act, ebit_plan,
       ebit_act / nullif(abs(rev_act), 0) AS ebit_margin_act,
       if(ebit_act IS NULL, NULL, ebit_plan / nullif(abs(rev_plan), 0)) AS ebit_margin_plan
FROM sums
