-- uses: ledger_lines
WITH sums AS (
    SELECT product_id, area, year, quarter, sum(COLUMNS('.*_(act|plan)$'))::DECIMAL(28, 6) AS "\0"
    FROM ledger_lines GROUP BY product_id, area, year, quarter
)
SELECT product_id, area, year, quarter, rev_act, rev_plan, cm_act, cm_plan,
       cm_act / nullif(abs(rev_act), 0) AS cm_margin_act,
       cm_plan / nullif(abs(rev_plan), 0) AS cm_margin_plan,
       coalesce(cm_margin_act - cm_margin_plan, cm_margin_act, -cm_margin_plan) * 100
           AS cm_margin_var_pp
FROM sums
